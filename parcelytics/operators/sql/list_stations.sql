SELECT code, coalesce(name_en, name_ja) AS name FROM stations
WHERE municipality_code IN (SELECT code FROM municipalities WHERE prefecture_code = '13')
  AND code IN (SELECT nearest_station_code FROM transactions WHERE nearest_station_code IS NOT NULL)
ORDER BY name COLLATE C, code COLLATE C LIMIT 500
