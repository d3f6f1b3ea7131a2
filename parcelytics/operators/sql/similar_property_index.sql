SELECT s.subject_id, t.transaction_year, round_even(quantile_cont(t.unit_price, 0.5), 0)::INTEGER AS median_price_m2,
  count(*) AS count
FROM subjects s JOIN transactions t ON t.municipality_code = s.municipality_code
WHERE t.property_type_raw = 'Pre-owned Condominiums, etc.' AND t.unit_price > 0 AND t.unit_price < 50000000 AND t.building_year IS NOT NULL
  AND t.area_m2 BETWEEN s.area_m2 * 0.7 AND s.area_m2 * 1.3
GROUP BY s.subject_id, t.transaction_year HAVING count(*) >= 5
