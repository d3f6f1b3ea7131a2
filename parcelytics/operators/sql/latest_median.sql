WITH base AS (
  SELECT * FROM transactions t WHERE t.prefecture_code = '13' AND t.municipality_code IN ('13103')
    AND t.property_type_raw IN ('Pre-owned Condominiums, etc.') AND t.transaction_year BETWEEN 2005 AND 2025),
latest AS (
  SELECT transaction_year AS y, transaction_quarter AS q FROM base
  WHERE transaction_quarter IS NOT NULL AND unit_price > 0
  ORDER BY transaction_year DESC, transaction_quarter DESC LIMIT 1),
lm AS (
  SELECT quantile_cont(b.unit_price, 0.5)::DOUBLE AS m FROM base b, latest l
  WHERE b.transaction_year = l.y AND b.transaction_quarter = l.q AND b.unit_price > 0 AND b.unit_price < 50000000),
om AS (SELECT quantile_cont(unit_price, 0.5)::DOUBLE AS m FROM base WHERE unit_price > 0 AND unit_price < 50000000),
pick AS (
  SELECT CASE WHEN (SELECT count(*) FROM latest) = 1 AND (SELECT m FROM lm) IS NOT NULL THEN 0 ELSE 1 END AS fb)
SELECT CASE WHEN fb = 0 THEN (SELECT y FROM latest) ELSE 2025 END::INTEGER AS year,
       CASE WHEN fb = 0 THEN (SELECT q FROM latest) ELSE 4 END::INTEGER AS quarter,
       CASE WHEN fb = 0 THEN (SELECT y FROM latest)::VARCHAR || ' Q' || (SELECT q FROM latest)::VARCHAR ELSE '2025 Q4' END AS period,
       CASE WHEN fb = 0 THEN (SELECT m FROM lm) ELSE (SELECT m FROM om) END AS median_price_m2,
       fb = 1 AS fallback
FROM pick
