SELECT 'work_programs' AS table_name, 'update_ts' AS time_column, count(*) AS rows, min(update_ts) AS first_at, max(update_ts) AS last_at FROM work_programs
UNION ALL SELECT 'up_description', 'fetched_at', count(*), min(fetched_at), max(fetched_at) FROM up_description
UNION ALL SELECT 'wp_markup', 'fetched_at', count(*), min(fetched_at), max(fetched_at) FROM wp_markup
UNION ALL SELECT 'evaluation_tool_pages', 'fetched_at', count(*), min(fetched_at), max(fetched_at) FROM evaluation_tool_pages
UNION ALL SELECT 'disc_by_year', 'loaded_at', count(*), min(loaded_at), max(loaded_at) FROM disc_by_year
UNION ALL SELECT 'wp_status_log', 'received_at', count(*), min(received_at), max(received_at) FROM wp_status_log
