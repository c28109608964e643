-- Plan records whose two JSON cells are NULL or JSON arrays.
SELECT id, academic_plan_in_field_of_study, wp_in_academic_plan, update_ts
FROM work_programs
WHERE (academic_plan_in_field_of_study IS NULL
       OR json_type(CASE WHEN json_valid(academic_plan_in_field_of_study) THEN academic_plan_in_field_of_study END) = 'ARRAY')
  AND (wp_in_academic_plan IS NULL
       OR json_type(CASE WHEN json_valid(wp_in_academic_plan) THEN wp_in_academic_plan END) = 'ARRAY')
