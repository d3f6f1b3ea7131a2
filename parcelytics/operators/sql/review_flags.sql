SELECT id, transaction_id, issue_code, created_at FROM data_quality_flags
WHERE issue_code <> 'sentinel_area_9999' AND NOT coalesce(reviewed, FALSE)
