WITH g AS (
  SELECT p.name_en AS prefecture, s.transaction_year AS year, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price
  FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.transaction_year BETWEEN 2016 AND 2024) s JOIN prefectures p ON p.code = s.prefecture_code
  GROUP BY 1, 2 HAVING count(*) >= 30)
SELECT g.prefecture, g.year, g.median_price,
  ((g.median_price - prev.median_price) / prev.median_price * 100)::DOUBLE AS yoy_pct
FROM g LEFT JOIN g prev ON prev.prefecture = g.prefecture AND prev.year = g.year - 1
