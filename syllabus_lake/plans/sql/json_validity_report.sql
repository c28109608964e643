SELECT 'work_programs' AS table_name, 'academic_plan_in_field_of_study' AS column_name, count(*) AS rows, count(*) FILTER (WHERE academic_plan_in_field_of_study IS NULL) AS null_cells,
       count(*) FILTER (WHERE academic_plan_in_field_of_study IS NOT NULL AND NOT json_valid(academic_plan_in_field_of_study)) AS invalid_cells FROM work_programs
UNION ALL
SELECT 'work_programs' AS table_name, 'wp_in_academic_plan' AS column_name, count(*) AS rows, count(*) FILTER (WHERE wp_in_academic_plan IS NULL) AS null_cells,
       count(*) FILTER (WHERE wp_in_academic_plan IS NOT NULL AND NOT json_valid(wp_in_academic_plan)) AS invalid_cells FROM work_programs
UNION ALL
SELECT 'up_description' AS table_name, 'disciplines_blocks' AS column_name, count(*) AS rows, count(*) FILTER (WHERE disciplines_blocks IS NULL) AS null_cells,
       count(*) FILTER (WHERE disciplines_blocks IS NOT NULL AND NOT json_valid(disciplines_blocks)) AS invalid_cells FROM up_description
UNION ALL
SELECT 'su_wp' AS table_name, 'wp_list' AS column_name, count(*) AS rows, count(*) FILTER (WHERE wp_list IS NULL) AS null_cells,
       count(*) FILTER (WHERE wp_list IS NOT NULL AND NOT json_valid(wp_list)) AS invalid_cells FROM su_wp
UNION ALL
SELECT 'wp_markup' AS table_name, 'prerequisites' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prerequisites IS NULL) AS null_cells,
       count(*) FILTER (WHERE prerequisites IS NOT NULL AND NOT json_valid(prerequisites)) AS invalid_cells FROM wp_markup
UNION ALL
SELECT 'wp_markup' AS table_name, 'outcomes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE outcomes IS NULL) AS null_cells,
       count(*) FILTER (WHERE outcomes IS NOT NULL AND NOT json_valid(outcomes)) AS invalid_cells FROM wp_markup
UNION ALL
SELECT 'evaluation_tool_pages' AS table_name, 'body' AS column_name, count(*) AS rows, count(*) FILTER (WHERE body IS NULL) AS null_cells,
       count(*) FILTER (WHERE body IS NOT NULL AND NOT json_valid(body)) AS invalid_cells FROM evaluation_tool_pages
UNION ALL
SELECT 'online_courses' AS table_name, 'institution' AS column_name, count(*) AS rows, count(*) FILTER (WHERE institution IS NULL) AS null_cells,
       count(*) FILTER (WHERE institution IS NOT NULL AND NOT json_valid(institution)) AS invalid_cells FROM online_courses
UNION ALL
SELECT 'online_courses' AS table_name, 'topic_with_online_course' AS column_name, count(*) AS rows, count(*) FILTER (WHERE topic_with_online_course IS NULL) AS null_cells,
       count(*) FILTER (WHERE topic_with_online_course IS NOT NULL AND NOT json_valid(topic_with_online_course)) AS invalid_cells FROM online_courses
UNION ALL
SELECT 'up_detail' AS table_name, 'academic_plan_in_field_of_study' AS column_name, count(*) AS rows, count(*) FILTER (WHERE academic_plan_in_field_of_study IS NULL) AS null_cells,
       count(*) FILTER (WHERE academic_plan_in_field_of_study IS NOT NULL AND NOT json_valid(academic_plan_in_field_of_study)) AS invalid_cells FROM up_detail
UNION ALL
SELECT 'wp_detail' AS table_name, 'structural_unit' AS column_name, count(*) AS rows, count(*) FILTER (WHERE structural_unit IS NULL) AS null_cells,
       count(*) FILTER (WHERE structural_unit IS NOT NULL AND NOT json_valid(structural_unit)) AS invalid_cells FROM wp_detail
UNION ALL
SELECT 'wp_detail' AS table_name, 'prerequisites' AS column_name, count(*) AS rows, count(*) FILTER (WHERE prerequisites IS NULL) AS null_cells,
       count(*) FILTER (WHERE prerequisites IS NOT NULL AND NOT json_valid(prerequisites)) AS invalid_cells FROM wp_detail
UNION ALL
SELECT 'wp_detail' AS table_name, 'discipline_sections' AS column_name, count(*) AS rows, count(*) FILTER (WHERE discipline_sections IS NULL) AS null_cells,
       count(*) FILTER (WHERE discipline_sections IS NOT NULL AND NOT json_valid(discipline_sections)) AS invalid_cells FROM wp_detail
UNION ALL
SELECT 'wp_detail' AS table_name, 'bibliographic_reference' AS column_name, count(*) AS rows, count(*) FILTER (WHERE bibliographic_reference IS NULL) AS null_cells,
       count(*) FILTER (WHERE bibliographic_reference IS NOT NULL AND NOT json_valid(bibliographic_reference)) AS invalid_cells FROM wp_detail
UNION ALL
SELECT 'wp_detail' AS table_name, 'outcomes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE outcomes IS NULL) AS null_cells,
       count(*) FILTER (WHERE outcomes IS NOT NULL AND NOT json_valid(outcomes)) AS invalid_cells FROM wp_detail
UNION ALL
SELECT 'wp_detail' AS table_name, 'certification_evaluation_tools' AS column_name, count(*) AS rows, count(*) FILTER (WHERE certification_evaluation_tools IS NULL) AS null_cells,
       count(*) FILTER (WHERE certification_evaluation_tools IS NOT NULL AND NOT json_valid(certification_evaluation_tools)) AS invalid_cells FROM wp_detail
UNION ALL
SELECT 'disc_by_year' AS table_name, 'work_programs' AS column_name, count(*) AS rows, count(*) FILTER (WHERE work_programs IS NULL) AS null_cells,
       count(*) FILTER (WHERE work_programs IS NOT NULL AND NOT json_valid(work_programs)) AS invalid_cells FROM disc_by_year
