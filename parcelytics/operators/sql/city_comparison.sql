WITH s AS (
  SELECT t.*, CASE
    WHEN municipality_code BETWEEN '13101' AND '13123' THEN 'Tokyo'
    WHEN municipality_code BETWEEN '27102' AND '27128' THEN 'Osaka'
    WHEN municipality_code BETWEEN '23101' AND '23116' THEN 'Nagoya'
    WHEN municipality_code BETWEEN '40101' AND '40109' THEN 'Fukuoka'
    WHEN municipality_code BETWEEN '26101' AND '26111' THEN 'Kyoto'
    WHEN prefecture_code = '01'
      AND (district_name ILIKE '%kita%jo%' OR district_name ILIKE '%minami%jo%' OR district_name ILIKE '%odori%'
           OR district_name ILIKE '%sapporo%' OR district_name ILIKE '%chuo%')
      AND NOT district_name ILIKE 'kitago%'
      AND district_name NOT IN ('Chuo1jo', 'Chuo2jo', 'Omagarichuo', 'Kyoeiodori', 'Minamiodori', 'Shimbashiodori', 'Kitaodori')
    THEN 'Sapporo' END AS city
  FROM (SELECT t.* FROM transactions t WHERE t.unit_price > 0 AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')) AND t.property_type_raw = 'Pre-owned Condominiums, etc.') t)
SELECT city, transaction_year AS year, round_even(quantile_cont(unit_price, 0.5), 0)::INTEGER AS median_price FROM s WHERE city IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 20
