WITH every AS (
    SELECT issue_code, reviewed, created_at, 0 AS archived FROM data_quality_flags
    UNION ALL
    SELECT issue_code, reviewed, created_at, 1 AS archived FROM archived_flags
),
monthly AS (
    SELECT issue_code, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS flags,
           count(*) FILTER (WHERE reviewed) AS reviewed, CAST(sum(archived) AS BIGINT) AS archived
    FROM every GROUP BY ALL
)
SELECT m.*, (SELECT CAST(sum(e.flags) AS BIGINT) FROM monthly e WHERE e.issue_code = m.issue_code AND e.month <= m.month) AS flags_to_date
FROM monthly m ORDER BY issue_code, month
