WITH p AS (WITH s AS (SELECT t.* FROM transactions t
    WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.prefecture_code = '13' AND t.municipality_code IN ('13103')
      AND t.property_type_raw IN ('Pre-owned Condominiums, etc.')
      AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')))
SELECT transaction_year, transaction_quarter, count(*) AS transaction_count, round(avg(unit_price))::BIGINT AS avg_price_m2,
       quantile_cont(unit_price, 0.5)::DOUBLE AS median_price_m2, round(avg(trade_price))::BIGINT AS avg_price
FROM s GROUP BY transaction_year, transaction_quarter)
SELECT p.transaction_year, p.transaction_quarter, p.transaction_year::VARCHAR || ' Q' || p.transaction_quarter::VARCHAR AS period,
  p.transaction_count,
  p.median_price_m2 * coalesce(r.rate, (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1), 1)::DOUBLE * 3.30579 AS median_fx,
  p.avg_price_m2 * coalesce(r.rate, (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1), 1)::DOUBLE * 3.30579 AS avg_m2_fx,
  p.avg_price * coalesce(r.rate, (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1), 1)::DOUBLE AS avg_price_fx,
  CASE WHEN r.rate IS NOT NULL THEN 'quarter' WHEN (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1) IS NOT NULL THEN 'latest' ELSE 'none' END AS rate_source
FROM p LEFT JOIN (SELECT year, quarter, max(rate) AS rate FROM fx_rates WHERE currency = 'USD' GROUP BY year, quarter) r ON r.year = p.transaction_year AND r.quarter = p.transaction_quarter
