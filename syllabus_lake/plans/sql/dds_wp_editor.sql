-- uses: stg_su_wp
SELECT TRY_CAST(json_extract_string(wp_list, '$.id') AS BIGINT) AS wp_id,
       TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS editor_id
FROM (
    SELECT wp_list, unnest(json_extract(wp_list, '$.editors[*]')) AS e FROM stg_su_wp WHERE wp_list IS NOT NULL
) AS x
