WITH g AS (
  SELECT transaction_year, CASE WHEN prefecture_code = '13' THEN 'T' ELSE 'N' END AS seg, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS m
  FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND TRUE) GROUP BY 1, 2 HAVING count(*) >= 100)
SELECT transaction_year, max(m) FILTER (WHERE seg = 'T') AS tokyo_median, max(m) FILTER (WHERE seg = 'N') AS national_median,
  (max(m) FILTER (WHERE seg = 'T'))::DOUBLE / (max(m) FILTER (WHERE seg = 'N'))::DOUBLE AS premium
FROM g GROUP BY 1
