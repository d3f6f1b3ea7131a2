SELECT t.municipality_code, t.prefecture_code, t.property_type_raw, t.transaction_year, m.name_en AS ward,
  count(*) AS transactions, round(avg(unit_price))::BIGINT AS avg_price_m2, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price_m2
FROM transactions t JOIN municipalities m ON m.code = t.municipality_code WHERE t.unit_price > 0 AND t.unit_price < 50000000 GROUP BY 1, 2, 3, 4, 5
