SELECT DISTINCT json_extract_string(work_programs, '$.discipline_code') AS discipline_code
FROM disc_by_year
WHERE json_type(CASE WHEN json_valid(work_programs) THEN work_programs END) = 'OBJECT'
ORDER BY discipline_code NULLS LAST
