WITH comp AS (WITH c AS (SELECT s.subject_id, t.id, t.unit_price, t.transaction_year, t.transaction_quarter
  FROM subjects s JOIN transactions t
    ON t.municipality_code = s.municipality_code AND t.property_type_raw = s.property_type_raw
  WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.transaction_year >= 2022
    AND t.area_m2 BETWEEN s.area_m2 * 0.7 AND s.area_m2 * 1.3
    AND (s.building_year IS NULL OR (t.building_year IS NOT NULL
         AND t.transaction_year - t.building_year BETWEEN greatest(0, 2025 - s.building_year - 10) AND 2025 - s.building_year + 10))
    AND (s.floor_plan IS NULL OR s.floor_plan = '' OR t.floor_plan = s.floor_plan)
    AND (s.district IS NULL OR s.district = '' OR contains(lower(t.district_name), lower(s.district)))),
r AS (SELECT *, row_number() OVER (PARTITION BY subject_id
        ORDER BY transaction_year DESC, transaction_quarter DESC NULLS LAST, id) AS rank FROM c)
SELECT subject_id, id, rank::INTEGER AS rank, unit_price FROM r WHERE rank <= 100),
st AS (SELECT subject_id, count(*) AS n, quantile_cont(unit_price, 0.5)::DOUBLE AS med, stddev_samp(unit_price) AS sd
       FROM comp GROUP BY subject_id)
SELECT s.subject_id, coalesce(st.n, 0)::BIGINT AS comparables,
  CASE WHEN st.n >= 3 THEN st.med END AS median_unit_price,
  CASE WHEN st.n >= 3 THEN st.sd END AS stddev,
  CASE WHEN st.n >= 3 THEN st.med * s.area_m2::DOUBLE END AS estimate,
  CASE WHEN st.n >= 3 THEN greatest(0.0, (st.med - st.sd) * s.area_m2::DOUBLE) END AS low,
  CASE WHEN st.n >= 3 THEN (st.med + st.sd) * s.area_m2::DOUBLE END AS high,
  CASE WHEN st.n >= 3 THEN 'ok' ELSE 'insufficient' END AS status
FROM subjects s LEFT JOIN st ON st.subject_id = s.subject_id
