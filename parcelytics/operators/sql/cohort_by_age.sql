SELECT transaction_year, transaction_quarter, cohort, quantile_cont(unit_price, 0.5)::DOUBLE AS median_price, avg(unit_price)::DOUBLE AS avg_price,
       count(*) AS count
FROM (SELECT *, CASE WHEN abs(age - 10) <= 2 THEN '10yr' WHEN abs(age - 20) <= 2 THEN '20yr' WHEN abs(age - 30) <= 2 THEN '30yr' END AS cohort
  FROM (SELECT t.*, (transaction_year - building_year) AS age FROM transactions t
  WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.prefecture_code = '13' AND t.municipality_code IN ('13103') AND t.property_type_raw IN ('Pre-owned Condominiums, etc.')
    AND t.transaction_year BETWEEN 2005 AND 2025) WHERE building_year IS NOT NULL) WHERE cohort IS NOT NULL AND transaction_quarter IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 5
