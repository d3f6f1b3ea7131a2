SELECT prefecture_code, municipality_code, property_type_raw, transaction_year, transaction_quarter,
  count(*) AS transaction_count, round(avg(unit_price))::BIGINT AS avg_price_m2, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price_m2, round(avg(trade_price))::BIGINT AS avg_price
FROM transactions t WHERE t.unit_price > 0 AND t.unit_price < 50000000 GROUP BY 1, 2, 3, 4, 5
