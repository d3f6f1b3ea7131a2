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
b AS (SELECT subject_id, min(unit_price)::DOUBLE AS lo, max(unit_price)::DOUBLE AS hi FROM comp GROUP BY subject_id),
x AS (SELECT c.subject_id, b.lo, b.hi,
        CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor((c.unit_price - b.lo) / (b.hi - b.lo) * 20.0) + 1, 20) END::INTEGER AS bin
      FROM comp c JOIN b ON b.subject_id = c.subject_id)
SELECT subject_id, bin, lo + (bin - 1) * ((hi - lo) / 20.0) AS bin_low, lo + bin * ((hi - lo) / 20.0) AS bin_high, count(*) AS n
FROM x GROUP BY subject_id, bin, lo, hi
