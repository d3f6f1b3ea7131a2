WITH idx AS (SELECT s.subject_id, t.transaction_year, round_even(quantile_cont(t.unit_price, 0.5), 0)::INTEGER AS median_price_m2,
  count(*) AS count
FROM subjects s JOIN transactions t ON t.municipality_code = s.municipality_code
WHERE t.property_type_raw = 'Pre-owned Condominiums, etc.' AND t.unit_price > 0 AND t.unit_price < 50000000 AND t.building_year IS NOT NULL
  AND t.area_m2 BETWEEN s.area_m2 * 0.7 AND s.area_m2 * 1.3
GROUP BY s.subject_id, t.transaction_year HAVING count(*) >= 5),
now AS (SELECT max(transaction_year) AS y FROM transactions),
per AS (SELECT i.subject_id, count(*) AS nrows,
          max(i.median_price_m2) FILTER (WHERE i.transaction_year = s.purchase_year)::DOUBLE AS p,
          max(i.median_price_m2) FILTER (WHERE i.transaction_year = (SELECT y FROM now))::DOUBLE AS c
        FROM idx i JOIN subjects s ON s.subject_id = i.subject_id
        WHERE s.purchase_year IS NOT NULL AND s.purchase_price IS NOT NULL
        GROUP BY i.subject_id)
SELECT s.subject_id, (p.c - p.p) / p.p * 100 AS market_change_pct,
  s.purchase_price * (1 + (p.c - p.p) / p.p) AS estimated_value,
  s.purchase_price * (1 + (p.c - p.p) / p.p) - s.purchase_price AS value_change,
  ((SELECT y FROM now) - s.purchase_year)::INTEGER AS years_held,
  (s.purchase_year - s.building_year)::INTEGER AS age_at_purchase,
  ((SELECT y FROM now) - s.building_year)::INTEGER AS age_now
FROM per p JOIN subjects s ON s.subject_id = p.subject_id
WHERE p.nrows >= 2 AND p.p IS NOT NULL AND p.c IS NOT NULL
