SELECT transaction_year, CASE WHEN structure IN ('RC', 'SRC') THEN 'RC/SRC' ELSE structure END AS structure_group,
  count(*) AS n, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price
FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.property_type_raw = 'Residential Land(Land and Building)' AND t.structure IN ('W', 'RC', 'SRC', 'S', 'LS') AND t.transaction_year >= 2010)
GROUP BY 1, 2 HAVING count(*) >= 30
