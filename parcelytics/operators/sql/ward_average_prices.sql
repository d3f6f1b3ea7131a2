SELECT m.name_en AS ward, count(*) AS transactions, round(avg(t.unit_price))::BIGINT AS avg_price_m2,
       round(avg(t.trade_price) / 1000000.0, 1)::DOUBLE AS avg_price_million
FROM transactions t JOIN municipalities m ON m.code = t.municipality_code
WHERE t.prefecture_code = '13' AND t.transaction_year = 2023 AND t.property_type_id = 1
GROUP BY m.name_en
