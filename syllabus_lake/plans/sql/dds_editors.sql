-- uses: stg_su_wp
WITH elements AS (
    SELECT unnest(json_extract(wp_list, '$.editors[*]')) AS e FROM stg_su_wp WHERE wp_list IS NOT NULL
), tuples AS (
    SELECT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS id,
           json_extract_string(e, '$.username') AS username,
           json_extract_string(e, '$.first_name') AS first_name,
           json_extract_string(e, '$.last_name') AS last_name,
           json_extract_string(e, '$.email') AS email,
           json_extract_string(e, '$.isu_number') AS isu_number,
           count(*) AS seen
    FROM elements
    GROUP BY ALL
)
SELECT id, username, first_name, last_name, email, isu_number
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seen DESC, email NULLS LAST, username NULLS LAST,
                                 first_name NULLS FIRST, last_name NULLS FIRST, isu_number NULLS FIRST) AS rn
    FROM tuples WHERE id IS NOT NULL
) AS t
WHERE rn = 1
UNION ALL
SELECT id, username, first_name, last_name, email, isu_number FROM tuples WHERE id IS NULL
