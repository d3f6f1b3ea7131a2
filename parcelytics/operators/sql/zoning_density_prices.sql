SELECT CASE WHEN floor_area_ratio <= 80 THEN '1. ≤80% FAR' WHEN floor_area_ratio <= 200 THEN '2. 100-200%'
  WHEN floor_area_ratio <= 400 THEN '3. 200-400%' ELSE '4. >400% FAR' END AS far_band, count(*) AS n, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price
FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.property_type_raw = 'Residential Land(Land Only)' AND t.floor_area_ratio IS NOT NULL AND t.transaction_year >= 2020)
GROUP BY 1 HAVING count(*) >= 100
