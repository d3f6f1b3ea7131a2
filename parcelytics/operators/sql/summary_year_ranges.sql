SELECT min(transaction_year) AS min_transaction_year, max(transaction_year) AS max_transaction_year,
  min(building_year) FILTER (WHERE building_year > 1900) AS min_building_year,
  max(building_year) FILTER (WHERE building_year > 1900) AS max_building_year FROM transactions
