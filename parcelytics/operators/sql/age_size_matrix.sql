SELECT (transaction_year - building_year)::INTEGER AS building_age,
       CASE WHEN area_m2 < 40 THEN 'Small (<40m²)' WHEN area_m2 < 70 THEN 'Medium (40-70m²)'
            WHEN area_m2 < 100 THEN 'Large (70-100m²)' ELSE 'XL (100m²+)' END AS size_band,
       round(avg(unit_price))::BIGINT AS avg_price_m2, count(*) AS count
FROM (SELECT t.* FROM transactions t
    WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.prefecture_code = '13' AND t.municipality_code IN ('13103')
      AND t.property_type_raw IN ('Pre-owned Condominiums, etc.')
      AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location'))) WHERE building_year IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 5
