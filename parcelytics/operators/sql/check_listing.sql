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
st AS (SELECT c.subject_id, count(*) AS n, quantile_cont(c.unit_price, 0.5)::DOUBLE AS med,
         count(*) FILTER (WHERE c.unit_price * s.area_m2 < s.listing_price) AS cheaper,
         any_value(s.listing_price) AS lp, any_value(s.area_m2)::DOUBLE AS a
       FROM comp c JOIN subjects s ON s.subject_id = c.subject_id
       WHERE s.listing_price IS NOT NULL GROUP BY c.subject_id HAVING count(*) >= 3),
v AS (SELECT subject_id, med * a AS fair_value, lp::DOUBLE - med * a AS diff, n, cheaper FROM st)
SELECT subject_id, fair_value, diff, diff / fair_value * 100 AS diff_pct,
  CASE WHEN diff / fair_value * 100 < -15 THEN 'underpriced' WHEN diff / fair_value * 100 < -5 THEN 'good value'
       WHEN diff / fair_value * 100 < 5 THEN 'fair' WHEN diff / fair_value * 100 < 15 THEN 'above market'
       ELSE 'overpriced' END AS verdict,
  CASE WHEN diff / fair_value * 100 < -5 THEN 'good' WHEN diff / fair_value * 100 > 15 THEN 'high' ELSE 'fair' END AS price_class,
  100.0 * cheaper / n AS percentile
FROM v
