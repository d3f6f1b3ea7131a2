SELECT transaction_year, transaction_quarter, cohort, quantile_cont(unit_price, 0.5)::DOUBLE AS median_price, avg(unit_price)::DOUBLE AS avg_price,
       count(*) AS count
FROM (SELECT *, CASE WHEN trade_price <= 30000000 THEN 'Entry (≤30M¥)' WHEN trade_price <= 50000000 THEN 'Affordable (>30-50M¥)'
  WHEN trade_price <= 80000000 THEN 'Mid-range (>50-80M¥)' WHEN trade_price <= 120000000 THEN 'Upper (>80-120M¥)'
  WHEN trade_price <= 200000000 THEN 'Premium (>120-200M¥)' WHEN trade_price <= 9999000000 THEN 'Luxury (>200M¥)' END AS cohort
  FROM (SELECT t.*, (transaction_year - building_year) AS age FROM transactions t
  WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.prefecture_code = '13' AND t.municipality_code IN ('13103') AND t.property_type_raw IN ('Pre-owned Condominiums, etc.')
    AND t.transaction_year BETWEEN 2005 AND 2025)) WHERE cohort IS NOT NULL AND transaction_quarter IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
