SELECT DISTINCT TRY_CAST(json_extract_string(work_programs, '$.id') AS BIGINT) AS id
FROM disc_by_year
WHERE json_type(CASE WHEN json_valid(work_programs) THEN work_programs END) = 'OBJECT'
  AND TRY_CAST(json_extract_string(work_programs, '$.id') AS BIGINT) IS NOT NULL
ORDER BY id
