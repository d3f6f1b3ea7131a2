SELECT CASE WHEN road_width_m < 3 THEN '1. <3m' WHEN road_width_m < 5 THEN '2. 3-5m' WHEN road_width_m < 8 THEN '3. 5-8m'
  WHEN road_width_m < 15 THEN '4. 8-15m' ELSE '5. 15m+' END AS road_band, count(*) AS n, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price
FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.property_type_raw = 'Residential Land(Land Only)' AND t.road_width_m IS NOT NULL AND t.transaction_year >= 2020)
GROUP BY 1 HAVING count(*) >= 100
