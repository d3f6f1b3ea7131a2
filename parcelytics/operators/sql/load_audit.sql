SELECT transaction_year, count(*) AS n FROM transactions
WHERE created_at > TIMESTAMPTZ '2025-06-19 00:00:00+00' AND created_at <= TIMESTAMPTZ '2025-06-20 00:00:00+00'
GROUP BY 1
