-- uses: stg_up_detail, dds_up, dds_levels
SELECT d.id AS op_id, u.id AS up_id, u.edu_program_name, u.selection_year, l.level_name, u.unit_id,
       d.on_check, d.laboriousness
FROM stg_up_detail AS d
JOIN dds_up AS u ON u.id = d.ap_isu_id
LEFT JOIN dds_levels AS l ON l.id = u.level_id
