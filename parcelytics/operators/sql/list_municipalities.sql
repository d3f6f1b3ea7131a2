SELECT code, coalesce(name_en, name_ja) AS name FROM municipalities
WHERE prefecture_code = '13' AND code IN (SELECT municipality_code FROM transactions WHERE municipality_code IS NOT NULL)
