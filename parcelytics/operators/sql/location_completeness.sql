SELECT '01' AS prefecture_code, count(*) AS total,
  count(*) FILTER (WHERE municipality_code IS NULL AND district_name IS NOT NULL) AS missing_municipality,
  count(*) FILTER (WHERE id IN (SELECT transaction_id FROM data_quality_flags WHERE issue_code = 'missing_both_location')) AS flagged_missing_both
FROM transactions WHERE prefecture_code = '01'
