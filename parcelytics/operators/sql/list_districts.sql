SELECT DISTINCT district_name FROM transactions
WHERE municipality_code IN ('13103', '13104') AND district_name IS NOT NULL AND district_name <> ''
