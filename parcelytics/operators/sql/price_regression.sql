WITH s AS (
  SELECT structure, (transaction_year - building_year)::DOUBLE AS x, unit_price::DOUBLE AS y FROM (SELECT t.* FROM transactions t
    WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.prefecture_code = '13' AND t.municipality_code IN ('13103')
      AND t.property_type_raw IN ('Pre-owned Condominiums, etc.')
      AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')))
  WHERE building_year IS NOT NULL AND unit_price IS NOT NULL AND transaction_year - building_year BETWEEN 0 AND 60)
SELECT 'structure' AS scope, structure, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r2
FROM s GROUP BY structure HAVING count(*) >= 2 AND min(x) < max(x)
UNION ALL
SELECT 'overall', NULL, count(*), regr_slope(y, x), regr_intercept(y, x), regr_r2(y, x)
FROM s HAVING count(*) > 10 AND min(x) < max(x)
