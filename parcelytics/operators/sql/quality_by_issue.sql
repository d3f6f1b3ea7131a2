SELECT issue_code, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM transactions) AS pct_of_sales,
  CASE WHEN issue_code LIKE 'sentinel\_%' ESCAPE '\' OR issue_code LIKE 'missing\_both\_%' ESCAPE '\' THEN 'critical' ELSE 'info' END AS severity
FROM data_quality_flags GROUP BY issue_code
