WITH g AS (SELECT transaction_year, transaction_quarter, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price, count(*) AS n
  FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.transaction_year >= 2015) GROUP BY 1, 2)
SELECT *, avg(median_price) OVER (PARTITION BY transaction_year) AS annual_baseline,
  (median_price - avg(median_price) OVER (PARTITION BY transaction_year)) / avg(median_price) OVER (PARTITION BY transaction_year) * 100 AS deviation_pct
FROM g
