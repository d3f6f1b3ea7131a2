SELECT t.id,
  t.trade_price * coalesce(r.rate, (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1), 1)::DOUBLE AS trade_price_fx,
  t.unit_price * coalesce(r.rate, (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1), 1)::DOUBLE AS unit_price_fx,
  CASE WHEN r.rate IS NOT NULL THEN 'quarter' WHEN (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1) IS NOT NULL THEN 'latest' ELSE 'none' END AS rate_source
FROM transactions t LEFT JOIN (SELECT year, quarter, max(rate) AS rate FROM fx_rates WHERE currency = 'USD' GROUP BY year, quarter) r ON r.year = t.transaction_year AND r.quarter = t.transaction_quarter
