SELECT id, unit_price::DOUBLE * 3.30579 AS unit_price_tsubo, area_m2::DOUBLE / 3.30579 AS area_tsubo, trade_price
FROM transactions
