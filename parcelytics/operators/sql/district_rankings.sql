SELECT district_name, count(*) AS n, round(avg(unit_price))::BIGINT AS avg_price_m2, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price_m2
FROM transactions t
WHERE t.prefecture_code = '13' AND t.property_type_raw IN ('Pre-owned Condominiums, etc.') AND t.transaction_year BETWEEN 2005 AND 2025 AND t.unit_price > 0 AND t.unit_price < 50000000 AND district_name IS NOT NULL AND district_name <> ''
GROUP BY district_name HAVING count(*) >= 5
ORDER BY median_price_m2 DESC, district_name LIMIT 50
