-- uses: stg_up_description, dds_directions, dds_units, dds_levels
SELECT h.id, h.plan_type, d.direction_id, CAST(h.ns_id AS INTEGER) AS ns_id,
       CAST(h.edu_program_id AS BIGINT) AS edu_program_id, h.edu_program_name, u.id AS unit_id, l.id AS level_id,
       h.university_partner, h.up_country, h.lang, h.military_department,
       CAST(h.selection_year AS INTEGER) AS selection_year
FROM stg_up_description AS h
LEFT JOIN dds_directions AS d ON d.direction_code = h.direction_code
LEFT JOIN dds_units AS u ON u.unit_title = h.faculty_name
LEFT JOIN dds_levels AS l ON l.training_period = h.training_period
