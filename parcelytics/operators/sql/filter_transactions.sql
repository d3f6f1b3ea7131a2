SELECT id, prefecture_code, municipality_code, district_name, property_type_raw,
       transaction_year, transaction_quarter, unit_price, trade_price, area_m2
FROM (SELECT t.* FROM transactions t
    WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.prefecture_code = '13' AND t.municipality_code IN ('13103')
      AND t.property_type_raw IN ('Pre-owned Condominiums, etc.')
      AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location')))
