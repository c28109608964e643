-- Last record of every tool id over the pages, in (fetched_at, position) order.
WITH pages AS (
    SELECT fetched_at, json_extract(body, '$.results[*]') AS r
    FROM evaluation_tool_pages
    WHERE json_type(json_extract(CASE WHEN json_valid(body) THEN body END, '$.results')) = 'ARRAY'
), recs AS (
    SELECT fetched_at, unnest(r) AS t, generate_subscripts(r, 1) AS pos FROM pages
), typed AS (
    SELECT TRY_CAST(json_extract_string(t, '$.id') AS BIGINT) AS id,
           json_extract_string(t, '$.type') AS type,
           json_extract_string(t, '$.name') AS name,
           json_extract_string(t, '$.description') AS description,
           TRY_CAST(json_extract_string(t, '$.check_point') AS BOOLEAN) AS check_point,
           TRY_CAST(json_extract_string(t, '$.deadline') AS INTEGER) AS deadline,
           TRY_CAST(json_extract_string(t, '$.semester') AS INTEGER) AS semester,
           TRY_CAST(json_extract_string(t, '$.min') AS DECIMAL(38, 18)) AS min,
           TRY_CAST(json_extract_string(t, '$.max') AS DECIMAL(38, 18)) AS max,
           CASE WHEN json_type(json_extract(t, '$.descipline_sections')) = 'ARRAY'
                THEN list_transform(json_extract_string(t, '$.descipline_sections[*]'), lambda x: TRY_CAST(x AS BIGINT)) END
               AS descipline_sections,
           json_extract_string(t, '$.evaluation_criteria') AS evaluation_criteria,
           TRY_CAST(json_extract_string(t, '$.wp_id') AS BIGINT) AS wp_id,
           fetched_at, pos
    FROM recs
)
SELECT id, type, name, description, check_point, deadline, semester, min, max, descipline_sections,
       evaluation_criteria, wp_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, pos DESC) AS rn FROM typed
) AS x
WHERE rn = 1 OR id IS NULL
