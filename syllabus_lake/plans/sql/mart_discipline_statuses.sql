-- uses: dds_wp, dds_states, dds_units, dds_wp_editor
SELECT w.wp_id, w.discipline_code, w.wp_title, s.state_name, un.unit_title,
       CAST(CASE WHEN w.wp_description IS NULL THEN 0 ELSE 1 END AS SMALLINT) AS description_flag,
       CAST(count(e.editor_id) AS INTEGER) AS number_od_editors
FROM dds_wp AS w
JOIN dds_states AS s ON s.id = w.wp_status
LEFT JOIN dds_units AS un ON un.id = w.unit_id
LEFT JOIN dds_wp_editor AS e ON e.wp_id = w.wp_id
GROUP BY w.wp_id, w.discipline_code, w.wp_title, s.state_name, un.unit_title, description_flag
