WITH rows AS (
    SELECT id, academic_year, TRY_CAST(json_extract_string(work_programs, '$.id') AS BIGINT) AS wp_id, ap_isu_id, title,
           json_extract_string(work_programs, '$.discipline_code') AS discipline_code, loaded_at
    FROM disc_by_year
    WHERE json_type(CASE WHEN json_valid(work_programs) THEN work_programs END) = 'OBJECT'
)
SELECT id, academic_year, wp_id, ap_isu_id, title, discipline_code, loaded_at AS last_loaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY id, academic_year, wp_id
                                 ORDER BY loaded_at DESC, title DESC NULLS LAST, discipline_code DESC NULLS LAST,
                                          ap_isu_id DESC NULLS LAST) AS rn
    FROM rows
) AS r
WHERE rn = 1
