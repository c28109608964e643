WITH triples AS (
    SELECT DISTINCT academic_year, id, TRY_CAST(json_extract_string(work_programs, '$.id') AS BIGINT) AS wp_id
    FROM disc_by_year
    WHERE json_type(CASE WHEN json_valid(work_programs) THEN work_programs END) = 'OBJECT'
)
SELECT academic_year, wp_id, count(*) AS plans FROM triples GROUP BY academic_year, wp_id
