-- All candidate rates of the five tiers.
SELECT * FROM regime_item_rates
UNION ALL SELECT * FROM regime_range_rates
UNION ALL SELECT * FROM package_rates
UNION ALL SELECT * FROM item_rates
UNION ALL SELECT * FROM range_rates
