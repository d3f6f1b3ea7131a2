SELECT municipality_code, name, n,
  avg_price_m2 * coalesce((SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1), 1)::DOUBLE AS avg_price_m2_fx,
  median_price_m2 * coalesce((SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1), 1)::DOUBLE AS median_price_m2_fx,
  CASE WHEN (SELECT rate FROM fx_rates WHERE currency = 'USD' ORDER BY year DESC, quarter DESC LIMIT 1) IS NULL THEN 'none' ELSE 'latest' END AS rate_source
FROM (SELECT t.municipality_code, coalesce(m.name_en, m.name_ja) AS name, count(*) AS n,
       round(avg(unit_price))::BIGINT AS avg_price_m2, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price_m2
FROM transactions t JOIN municipalities m ON m.code = t.municipality_code
WHERE t.prefecture_code = '13' AND t.property_type_raw IN ('Pre-owned Condominiums, etc.') AND t.transaction_year BETWEEN 2005 AND 2025 AND t.unit_price > 0 AND t.unit_price < 50000000
GROUP BY t.municipality_code, coalesce(m.name_en, m.name_ja) HAVING count(*) >= 5)
