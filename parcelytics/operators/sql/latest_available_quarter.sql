SELECT request_year AS year, request_quarter AS quarter
FROM feed_responses
WHERE prefecture_code = '13' AND http_status = 200 AND request_quarter BETWEEN 1 AND 4
  AND request_year * 4 + request_quarter - 1 BETWEEN 2026 * 4 - 4 AND 2026 * 4 - 1
ORDER BY request_year DESC, request_quarter DESC
LIMIT 1
