SELECT m.name_en AS ward, count(*) AS n, round(avg(unit_price))::BIGINT AS avg_price_m2, quantile_cont(unit_price, 0.5)::DOUBLE AS median_price_m2
FROM transactions t LEFT JOIN municipalities m ON m.code = t.municipality_code
WHERE t.prefecture_code = '13' AND t.property_type_raw IN ('Pre-owned Condominiums, etc.') AND t.transaction_year BETWEEN 2005 AND 2025 AND t.unit_price > 0 AND t.unit_price < 50000000
GROUP BY m.name_en HAVING count(*) > 10
