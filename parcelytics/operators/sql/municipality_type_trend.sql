SELECT transaction_year, transaction_quarter, count(*) AS transactions,
       round(avg(unit_price))::BIGINT AS avg_price_per_m2, round_even(quantile_cont(unit_price, 0.5), 0)::BIGINT AS median
FROM transactions WHERE municipality_code = '13103' AND property_type_id = 1 AND unit_price IS NOT NULL
GROUP BY 1, 2
