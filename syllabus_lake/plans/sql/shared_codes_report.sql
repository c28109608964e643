-- uses: _plan_discipline_elements
WITH pairs AS (
    SELECT DISTINCT json_extract_string(e, '$.discipline_code') AS discipline_code,
           TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS wp_id
    FROM _plan_discipline_elements
)
SELECT discipline_code, count(*) AS ids, list_sort(list(wp_id)) AS wp_ids
FROM pairs
WHERE discipline_code IS NOT NULL AND wp_id IS NOT NULL
GROUP BY discipline_code
HAVING count(*) >= 2
