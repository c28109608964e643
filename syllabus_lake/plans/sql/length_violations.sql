SELECT 'up_detail' AS table_name, 'on_check' AS column_name, 20 AS max_chars,
       count(*) FILTER (WHERE length(on_check) > 20) AS violations, CAST(max(length(on_check)) AS INTEGER) AS longest FROM up_detail
UNION ALL SELECT 'wp_detail', 'discipline_code', 20, count(*) FILTER (WHERE length(discipline_code) > 20), CAST(max(length(discipline_code)) AS INTEGER) FROM wp_detail
UNION ALL SELECT 'wp_detail', 'expertise_status', 3, count(*) FILTER (WHERE length(expertise_status) > 3), CAST(max(length(expertise_status)) AS INTEGER) FROM wp_detail
UNION ALL SELECT 'practice', 'discipline_code', 20, count(*) FILTER (WHERE length(discipline_code) > 20), CAST(max(length(discipline_code)) AS INTEGER) FROM practice
UNION ALL SELECT 'practice', 'language', 20, count(*) FILTER (WHERE length(language) > 20), CAST(max(length(language)) AS INTEGER) FROM practice
UNION ALL SELECT 'practice', 'ze_v_sem', 30, count(*) FILTER (WHERE length(ze_v_sem) > 30), CAST(max(length(ze_v_sem)) AS INTEGER) FROM practice
UNION ALL SELECT 'practice', 'practice_base', 20, count(*) FILTER (WHERE length(practice_base) > 20), CAST(max(length(practice_base)) AS INTEGER) FROM practice
