SELECT transaction_year, count(*) FILTER (WHERE property_type_raw = 'Pre-owned Condominiums, etc.') AS condo_count,
  round_even(quantile_cont(unit_price, 0.5) FILTER (WHERE property_type_raw = 'Pre-owned Condominiums, etc.'), 0)::INTEGER AS median_price
FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.transaction_year >= 2010) GROUP BY 1
