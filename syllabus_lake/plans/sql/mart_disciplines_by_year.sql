-- uses: stg_wp_detail
SELECT CAST(d.ap_isu_id AS VARCHAR) AS ap_isu_id, d.title AS op_title, w.discipline_code, w.title AS disc_title,
       w.description, json_extract_string(w.structural_unit, '$.title') AS su_title, w.prerequisites,
       w.discipline_sections, w.bibliographic_reference, w.outcomes, w.certification_evaluation_tools,
       CASE w.expertise_status WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив' WHEN 'EX' THEN 'на экспертизе'
                               WHEN 'RE' THEN 'на доработке' ELSE 'в работе' END AS state_name
FROM disc_by_year AS d
JOIN stg_wp_detail AS w ON CAST(w.id AS VARCHAR) = json_extract_string(d.work_programs, '$.id')
WHERE json_type(CASE WHEN json_valid(d.work_programs) THEN d.work_programs END) = 'OBJECT'
