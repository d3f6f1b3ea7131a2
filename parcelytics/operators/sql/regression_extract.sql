SELECT id, building_age, unit_price, area_m2, floor_number FROM transactions
WHERE municipality_code = '13103' AND property_type_id = 1 AND transaction_year >= 2020
  AND building_age BETWEEN 0 AND 50 AND unit_price BETWEEN 500000 AND 3000000
