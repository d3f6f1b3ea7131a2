WITH g AS (
  SELECT property_type_raw AS property_type, transaction_year AS year, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price
  FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.prefecture_code = '13' AND t.transaction_year BETWEEN 2016 AND 2024 AND t.property_type_raw IN ('Pre-owned Condominiums, etc.', 'Residential Land(Land Only)', 'Residential Land(Land and Building)', 'Pre-owned House'))
  GROUP BY 1, 2 HAVING count(*) >= 10),
k AS (SELECT property_type FROM g GROUP BY 1 HAVING count(*) >= 3)
SELECT * FROM g WHERE property_type IN (SELECT property_type FROM k) AND (SELECT count(*) FROM k) >= 2
