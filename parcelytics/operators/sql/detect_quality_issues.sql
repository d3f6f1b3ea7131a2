SELECT transaction_id, issue_code,
  CASE WHEN issue_code = 'missing_municipality_code' THEN 'harmless' ELSE 'critical' END AS severity FROM (SELECT id AS transaction_id, 'sentinel_area_9999' AS issue_code, 1 AS o FROM transactions WHERE area_m2 = 9999
UNION ALL SELECT id, 'sentinel_area_8888', 2 FROM transactions WHERE area_m2 = 8888
UNION ALL SELECT id, 'sentinel_price_extreme_low', 3 FROM transactions WHERE trade_price > 0 AND trade_price < 1000
UNION ALL SELECT id, 'missing_municipality_code', 4 FROM transactions WHERE municipality_code IS NULL AND district_name IS NOT NULL
UNION ALL SELECT id, 'missing_both_location', 5 FROM transactions WHERE municipality_code IS NULL AND (district_name IS NULL OR district_name = ''))
