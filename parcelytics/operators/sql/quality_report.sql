SELECT (SELECT count(*) FROM transactions) AS total,
  (SELECT count(DISTINCT transaction_id) FROM data_quality_flags) AS flagged,
  (SELECT count(*) FROM transactions) - (SELECT count(DISTINCT transaction_id) FROM data_quality_flags) AS clean,
  100.0 * (SELECT count(DISTINCT transaction_id) FROM data_quality_flags) / (SELECT count(*) FROM transactions) AS pct_flagged
