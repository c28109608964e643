-- uses: dds_up, dds_wp_up, dds_wp, dds_states, dds_units, dds_wp_editor, dds_wp_markup
SELECT u.id AS up_id, u.edu_program_name, w.discipline_code, w.wp_title, un.unit_title, s.state_name,
       CASE WHEN w.wp_description IS NULL THEN 0 ELSE 1 END AS description_flag,
       m.prerequisites_cnt, m.outcomes_cnt, count(e.editor_id) AS number_od_editors,
       'https://curriculum.example/work-program/' || CAST(wu.wp_id AS VARCHAR) AS link
FROM dds_up AS u
LEFT JOIN dds_wp_up AS wu ON wu.up_id = u.id
LEFT JOIN dds_wp AS w ON w.wp_id = wu.wp_id
LEFT JOIN dds_states AS s ON s.id = w.wp_status
LEFT JOIN dds_units AS un ON un.id = w.unit_id
LEFT JOIN dds_wp_editor AS e ON e.wp_id = w.wp_id
LEFT JOIN dds_wp_markup AS m ON m.discipline_code = TRY_CAST(w.discipline_code AS BIGINT)
WHERE u.selection_year = 2022
GROUP BY u.id, u.edu_program_name, w.discipline_code, w.wp_title, un.unit_title, s.state_name, description_flag,
         m.prerequisites_cnt, m.outcomes_cnt, link
