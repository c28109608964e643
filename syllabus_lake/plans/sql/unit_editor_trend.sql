-- uses: history_scd2
WITH lists AS (
    SELECT fetched_at, fak_id, CASE WHEN json_valid(work_programs) THEN work_programs END AS cell FROM unit_list_fetches
), held AS (
    SELECT fetched_at, fak_id, w, TRY_CAST(json_extract_string(w, '$.id') AS BIGINT) AS wp_id
    FROM (SELECT fetched_at, fak_id, unnest(json_extract(cell, '$[*]')) AS w FROM lists WHERE json_type(cell) = 'ARRAY') AS x
), owners AS (
    SELECT fetched_at, 'unit' AS owner_kind, fak_id AS owner_id, wp_id FROM held
    UNION
    SELECT fetched_at, 'editor', TRY_CAST(json_extract_string(e, '$.id') AS BIGINT), wp_id
    FROM (SELECT fetched_at, wp_id, unnest(json_extract(w, '$.editors[*]')) AS e FROM held) AS y
)
SELECT o.fetched_at, o.owner_kind, o.owner_id, count(*) AS disciplines,
       count(*) FILTER (WHERE h.status = 'AC') AS approved, count(*) FILTER (WHERE h.description IS NOT NULL) AS annotated,
       count(*) FILTER (WHERE h.status = 'AC') / count(*) AS approved_share,
       count(*) FILTER (WHERE h.description IS NOT NULL) / count(*) AS annotated_share
FROM owners AS o
LEFT JOIN history_scd2 AS h
    ON h.wp_id = o.wp_id AND h.valid_from <= o.fetched_at AND (h.valid_to IS NULL OR o.fetched_at < h.valid_to)
WHERE o.wp_id IS NOT NULL AND o.owner_id IS NOT NULL
GROUP BY o.fetched_at, o.owner_kind, o.owner_id
