WITH used AS (
  SELECT *, ln(unit_price) x FROM transactions WHERE unit_price > 0 AND unit_price < 50000000 AND municipality_code IS NOT NULL AND property_type_raw IS NOT NULL
    AND id NOT IN (SELECT transaction_id FROM data_quality_flags WHERE issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location'))
), years AS (SELECT DISTINCT municipality_code, property_type_raw, transaction_year FROM used), peers AS (
  SELECT y.*, u.x, u.unit_price FROM years y JOIN used u USING (municipality_code, property_type_raw) WHERE abs(u.transaction_year - y.transaction_year) <= 1
), middle AS (
  SELECT municipality_code, property_type_raw, transaction_year, count(*) n, quantile_cont(x, 0.5) m, quantile_cont(unit_price::DOUBLE, 0.5) p FROM peers GROUP BY ALL
), spread AS (
  SELECT municipality_code, property_type_raw, transaction_year, quantile_cont(abs(x - m), 0.5) d FROM peers JOIN middle USING (municipality_code, property_type_raw, transaction_year) GROUP BY ALL
)
SELECT id, unit_price, n peers, p peer_median, 0.6745 * (x - m) / d score
FROM used JOIN middle USING (municipality_code, property_type_raw, transaction_year) JOIN spread USING (municipality_code, property_type_raw, transaction_year)
WHERE n >= 30 AND d > 0 AND abs(0.6745 * (x - m) / d) > 3.5
