WITH g AS (
  SELECT s.transaction_year, m.name_en AS ward, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price, count(*) AS n
  FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.prefecture_code = '13' AND t.property_type_raw = 'Pre-owned Condominiums, etc.' AND t.transaction_year >= 2010) s
  JOIN municipalities m ON m.code = s.municipality_code AND m.name_en LIKE '%Ward%'
  GROUP BY 1, 2 HAVING count(*) >= 20),
top AS (SELECT ward FROM g WHERE transaction_year = (SELECT max(transaction_year) FROM g)
  ORDER BY median_price DESC, ward LIMIT 10)
SELECT transaction_year, ward, median_price, n FROM g WHERE ward IN (SELECT ward FROM top)
