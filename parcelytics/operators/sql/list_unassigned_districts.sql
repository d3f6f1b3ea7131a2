SELECT DISTINCT district_name FROM transactions
WHERE prefecture_code = '01' AND municipality_code IS NULL AND district_name IS NOT NULL AND district_name <> ''
ORDER BY district_name COLLATE C LIMIT 500
