WITH qs AS (
  SELECT c.currency, (i // 4)::INTEGER AS year, (i % 4 + 1)::INTEGER AS quarter
  FROM (VALUES ('USD'), ('EUR'), ('GBP')) c(currency), range(2005 * 4, 2026 * 4 + 1) r(i)),
missing AS (SELECT *, make_date(year, quarter * 3 - 1, 15) AS target FROM qs
  WHERE NOT EXISTS (SELECT 1 FROM fx_rates f WHERE f.currency = qs.currency AND f.year = qs.year AND f.quarter = qs.quarter))
SELECT m.currency, m.year, m.quarter,
  (SELECT d.rate FROM fx_daily d WHERE d.currency = m.currency AND d.day <= m.target ORDER BY d.day DESC LIMIT 1) AS rate,
  m.target AS rate_date
FROM missing m
WHERE EXISTS (SELECT 1 FROM fx_daily d WHERE d.currency = m.currency AND d.day <= m.target)
