WITH s AS (SELECT t.* FROM transactions t
    WHERE t.unit_price > 0 AND t.unit_price < 50000000 AND t.prefecture_code = '13' AND t.municipality_code IN ('13103')
      AND t.property_type_raw IN ('Pre-owned Condominiums, etc.')
      AND NOT EXISTS (SELECT 1 FROM data_quality_flags f WHERE f.transaction_id = t.id AND f.issue_code IN ('sentinel_area_9999', 'sentinel_area_8888', 'sentinel_price_extreme_low', 'missing_both_location'))), b AS (SELECT min(unit_price)::DOUBLE AS lo, max(unit_price)::DOUBLE AS hi FROM s),
x AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((unit_price - lo) / (hi - lo) * 50.0) + 1, 50) END::INTEGER AS bin, lo, hi
      FROM s, b)
SELECT bin, lo + (bin - 1) * ((hi - lo) / 50.0) AS bin_low, lo + bin * ((hi - lo) / 50.0) AS bin_high, count(*) AS n
FROM x GROUP BY bin, lo, hi
