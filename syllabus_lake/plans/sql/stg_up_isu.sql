-- Latest header rows of plan 18339, once per occurrence of 18339 among the plan records' links.
WITH occ AS (
    SELECT TRY_CAST(json_extract_string(e, '$.ap_isu_id') AS BIGINT) AS ap_isu_id
    FROM (
        SELECT unnest(json_extract(academic_plan_in_field_of_study, '$[*]')) AS e
        FROM work_programs
        WHERE json_type(CASE WHEN json_valid(academic_plan_in_field_of_study) THEN academic_plan_in_field_of_study END) = 'ARRAY'
    ) AS x
), latest AS (
    SELECT * FROM up_description
    WHERE id = 18339 AND fetched_at = (SELECT max(fetched_at) FROM up_description WHERE id = 18339)
)
SELECT l.id, l.plan_type, l.direction_id, l.ns_id, l.direction_code, l.direction_name, l.edu_program_id,
       l.edu_program_name, l.faculty_id, l.faculty_name, l.training_period, l.university_partner, l.up_country,
       l.lang, l.military_department, l.total_intensity, l.ognp_id, l.ognp_name, l.selection_year,
       l.disciplines_blocks
FROM latest AS l JOIN occ ON occ.ap_isu_id = l.id
