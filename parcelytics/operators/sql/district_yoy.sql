WITH g AS (
  SELECT district_name, transaction_year AS year, count(*) AS n,
         round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price
  FROM transactions
  WHERE unit_price > 0 AND unit_price < 50000000 AND district_name IS NOT NULL AND district_name <> ''
    AND transaction_year BETWEEN 2016 AND 2024 AND prefecture_code = '13' AND municipality_code IN ('13104')
    AND property_type_raw IN ('Pre-owned Condominiums, etc.')
  GROUP BY district_name, transaction_year HAVING count(*) >= 3)
SELECT g.district_name, g.year, g.n, g.median_price,
       ((g.median_price - p.median_price) / p.median_price * 100)::DOUBLE AS yoy_pct
FROM g LEFT JOIN g p ON p.district_name = g.district_name AND p.year = g.year - 1
