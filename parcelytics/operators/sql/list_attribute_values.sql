SELECT DISTINCT 'property_type' AS kind, property_type_raw AS value FROM transactions WHERE property_type_raw <> ''
UNION SELECT DISTINCT 'structure', structure FROM transactions WHERE structure <> ''
UNION SELECT DISTINCT 'floor_plan', floor_plan FROM transactions WHERE floor_plan <> ''
