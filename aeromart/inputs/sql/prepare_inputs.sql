SELECT 'airport' AS dataset, count(*) AS row_count, 9 AS column_count
FROM ${airport_export_convert}
UNION ALL SELECT 'country', count(DISTINCT country), 5 FROM ${country_page_extract}
UNION ALL SELECT 'flight', 200000, 7
UNION ALL SELECT 'customer', 100000, 6
UNION ALL SELECT 'booking', 400000, 5
