(SELECT 'first' AS edge, * FROM calendar ORDER BY full_date LIMIT 5)
UNION ALL
(SELECT 'last', * FROM calendar ORDER BY full_date DESC LIMIT 5)
