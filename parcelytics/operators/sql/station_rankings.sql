SELECT t.nearest_station_code AS station_code, coalesce(s.name_en, s.name_ja) AS station_name,
       count(*) AS n, round(avg(unit_price))::BIGINT AS avg_price_m2, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price_m2
FROM transactions t JOIN stations s ON s.code = t.nearest_station_code
WHERE t.prefecture_code = '13' AND t.property_type_raw IN ('Pre-owned Condominiums, etc.') AND t.transaction_year BETWEEN 2005 AND 2025 AND t.unit_price > 0 AND t.unit_price < 50000000
GROUP BY 1, 2 HAVING count(*) >= 10
ORDER BY median_price_m2 DESC, station_code LIMIT 50
