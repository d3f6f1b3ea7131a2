SELECT code, name_en FROM prefectures WHERE code IN (SELECT prefecture_code FROM transactions)
