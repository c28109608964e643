-- Every discipline element (as JSON) of the plan records whose cell is a JSON array.
SELECT id, unnest(json_extract(wp_in_academic_plan, '$[*]')) AS e
FROM work_programs
WHERE json_type(CASE WHEN json_valid(wp_in_academic_plan) THEN wp_in_academic_plan END) = 'ARRAY'
