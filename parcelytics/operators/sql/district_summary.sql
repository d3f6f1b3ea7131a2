SELECT district_name, avg(median_price_m2) AS mean_median_price_m2, sum(n)::BIGINT AS total_n,
       count(*) AS periods
FROM (SELECT district_name, transaction_year, transaction_quarter, count(*) AS n, round(avg(unit_price))::BIGINT AS avg_price_m2,
       quantile_cont(unit_price, 0.5)::DOUBLE AS median_price_m2
FROM transactions t
WHERE t.prefecture_code = '13' AND t.property_type_raw IN ('Pre-owned Condominiums, etc.') AND t.transaction_year BETWEEN 2005 AND 2025 AND t.unit_price > 0 AND t.unit_price < 50000000 AND t.municipality_code IN ('13104') AND district_name IS NOT NULL AND district_name <> ''
GROUP BY district_name, transaction_year, transaction_quarter HAVING count(*) >= 3) GROUP BY district_name
