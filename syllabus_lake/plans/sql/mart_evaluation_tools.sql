-- uses: dds_up, dds_levels, dds_wp_up, dds_wp, dds_states, dds_units, dds_wp_editor, dds_wp_markup, stg_evaluation_tools
SELECT u.id AS up_id, u.edu_program_name, l.level_name, u.selection_year, pu.unit_title AS up_unit,
       w.discipline_code, w.wp_title, du.unit_title AS disc_unit, s.state_name, t.type AS tool_type, t.id AS tool_id
FROM dds_up AS u
JOIN dds_levels AS l ON l.id = u.level_id
LEFT JOIN dds_units AS pu ON pu.id = u.unit_id
LEFT JOIN dds_wp_up AS wu ON wu.up_id = u.id
LEFT JOIN dds_wp AS w ON w.wp_id = wu.wp_id
LEFT JOIN dds_states AS s ON s.id = w.wp_status
LEFT JOIN dds_units AS du ON du.id = w.unit_id
LEFT JOIN dds_wp_editor AS e ON e.wp_id = w.wp_id
LEFT JOIN dds_wp_markup AS m ON m.discipline_code = TRY_CAST(w.discipline_code AS BIGINT)
LEFT JOIN stg_evaluation_tools AS t ON t.wp_id = w.wp_id
WHERE (l.level_name = 'бакалавриат' AND u.selection_year > 2018)
   OR l.level_name = 'специалитет'
   OR (l.level_name = 'магистратура' AND u.selection_year > 2020)
