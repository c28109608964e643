-- uses: stg_work_programs
-- Discipline elements of the staged plan records.
SELECT id, unnest(json_extract(wp_in_academic_plan, '$[*]')) AS e
FROM stg_work_programs
WHERE wp_in_academic_plan IS NOT NULL
