-- Every plan-header link element of the plan records whose cell is a JSON array.
SELECT id, TRY_CAST(json_extract_string(e, '$.ap_isu_id') AS BIGINT) AS ap_isu_id
FROM (
    SELECT id, unnest(json_extract(academic_plan_in_field_of_study, '$[*]')) AS e
    FROM work_programs
    WHERE json_type(CASE WHEN json_valid(academic_plan_in_field_of_study) THEN academic_plan_in_field_of_study END) = 'ARRAY'
) AS x
