SELECT 'prefecture' AS filter_type, code, name_en AS name FROM prefectures
  WHERE code IN (SELECT prefecture_code FROM transactions)
UNION SELECT DISTINCT 'property_type', NULL, property_type_raw FROM transactions WHERE property_type_raw IS NOT NULL
UNION SELECT DISTINCT 'structure', NULL, structure FROM transactions WHERE structure <> ''
UNION SELECT DISTINCT 'floor_plan', NULL, floor_plan FROM transactions WHERE floor_plan <> ''
