-- uses: _stg_wp_elements, stg_su_wp, dds_states
WITH a AS (
    SELECT DISTINCT json_extract_string(e, '$.id') AS id,
           json_extract_string(e, '$.discipline_code') AS discipline_code,
           json_extract_string(e, '$.description') AS description,
           json_extract_string(e, '$.status') AS status
    FROM _stg_wp_elements
), b AS (
    SELECT fak_id, json_extract_string(wp_list, '$.title') AS title,
           json_extract_string(wp_list, '$.discipline_code') AS code
    FROM stg_su_wp WHERE wp_list IS NOT NULL
)
SELECT TRY_CAST(a.id AS BIGINT) AS wp_id, a.discipline_code, b.title AS wp_title, s.id AS wp_status,
       b.fak_id AS unit_id, a.description AS wp_description
FROM a
LEFT JOIN b ON b.code = a.discipline_code
LEFT JOIN dds_states AS s ON s.cop_state = a.status
