SELECT 'work_programs' AS table_name, 'id' AS column_name, CAST(NULL AS DATE) AS fetch_date, id AS key_value, count(*) AS n
FROM work_programs WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'up_detail', 'id', NULL, id, count(*) FROM up_detail WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'wp_detail', 'id', NULL, id, count(*) FROM wp_detail WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'online_courses', 'id', NULL, id, count(*) FROM online_courses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'practice', 'id', NULL, id, count(*) FROM practice WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'up_description', 'id', CAST(fetched_at AS DATE), id, count(*) FROM up_description WHERE id IS NOT NULL
    GROUP BY CAST(fetched_at AS DATE), id HAVING count(*) > 1
UNION ALL SELECT 'wp_markup', 'id', CAST(fetched_at AS DATE), id, count(*) FROM wp_markup WHERE id IS NOT NULL
    GROUP BY CAST(fetched_at AS DATE), id HAVING count(*) > 1
