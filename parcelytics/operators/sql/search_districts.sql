SELECT district_name, count(*) AS n FROM transactions
WHERE prefecture_code = '13' AND district_name IS NOT NULL AND district_name <> '' AND district_name ILIKE '%kita%'
GROUP BY district_name ORDER BY n DESC, district_name COLLATE C LIMIT 50
