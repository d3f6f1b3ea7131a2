WITH t AS (SELECT * FROM transactions WHERE unit_price > 0 AND unit_price < 50000000 AND municipality_code IS NOT NULL AND area_m2 IS NOT NULL),
v AS (
  SELECT s.id, s.prefecture_code, s.property_type_raw, CASE WHEN count(c.id) >= 3 THEN (quantile_cont(c.unit_price::DOUBLE, 0.5) - s.unit_price) / s.unit_price END e
  FROM t s LEFT JOIN t c ON c.municipality_code = s.municipality_code AND c.property_type_raw = s.property_type_raw
    AND c.transaction_year BETWEEN 2021 AND 2023 AND c.area_m2 BETWEEN 0.7 * s.area_m2 AND 1.3 * s.area_m2
    AND (s.building_year IS NULL OR c.transaction_year - c.building_year BETWEEN greatest(0, 2014 - s.building_year) AND 2034 - s.building_year)
  WHERE s.transaction_year = 2024 GROUP BY s.id, s.prefecture_code, s.property_type_raw, s.unit_price
)
SELECT prefecture_code, property_type_raw, count(*) tested, count(e) valued, quantile_cont(e, 0.5) median_error,
  quantile_cont(abs(e), 0.5) median_abs_error, avg((abs(e) <= 0.2)::INT) share_within_20 FROM v GROUP BY ALL
