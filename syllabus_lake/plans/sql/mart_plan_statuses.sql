-- uses: dds_up, dds_levels, dds_wp_up, dds_wp, dds_states, dds_units
SELECT u.edu_program_name, u.selection_year, un.unit_title, l.level_name, u.id AS up_id, s.state_name,
       CAST(count(DISTINCT w.discipline_code) AS INTEGER) AS state_count,
       CAST(count(w.wp_description) AS INTEGER) AS annotated
FROM dds_up AS u
JOIN dds_levels AS l ON l.id = u.level_id
JOIN dds_wp_up AS wu ON wu.up_id = u.id
JOIN dds_wp AS w ON w.wp_id = wu.wp_id
JOIN dds_states AS s ON s.id = w.wp_status
LEFT JOIN dds_units AS un ON un.id = u.unit_id
GROUP BY u.edu_program_name, u.selection_year, un.unit_title, l.level_name, u.id, s.state_name
