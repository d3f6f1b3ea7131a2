WITH s AS (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.trade_price IS NOT NULL AND t.transaction_year >= 2010),
y AS (SELECT transaction_year, count(*) AS total,
  count(*) FILTER (WHERE trade_price < 10000000) AS b0,
  count(*) FILTER (WHERE trade_price >= 10000000 AND trade_price < 50000000) AS b1,
  count(*) FILTER (WHERE trade_price >= 50000000 AND trade_price < 100000000) AS b2,
  count(*) FILTER (WHERE trade_price >= 100000000) AS b3 FROM s GROUP BY 1)
SELECT transaction_year, '<¥10M' AS bracket, b0 AS count, 100.0 * b0 / total AS share_pct FROM y
UNION ALL SELECT transaction_year, '¥10–50M', b1, 100.0 * b1 / total FROM y
UNION ALL SELECT transaction_year, '¥50–100M', b2, 100.0 * b2 / total FROM y
UNION ALL SELECT transaction_year, '¥100M+', b3, 100.0 * b3 / total FROM y
