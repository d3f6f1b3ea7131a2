SELECT CASE WHEN lower(remarks) LIKE '%auction%' OR lower(remarks) LIKE '%arbiter%' THEN 'Auction/Court'
  WHEN lower(remarks) LIKE '%related%' THEN 'Related Party' WHEN lower(remarks) LIKE '%adjacent%' THEN 'Adjacent Land'
  ELSE 'Arms-length' END AS deal_type, property_type_raw, count(*) AS n, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price
FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.property_type_raw IN ('Pre-owned Condominiums, etc.', 'Residential Land(Land and Building)')) GROUP BY 1, 2 HAVING count(*) >= 50
