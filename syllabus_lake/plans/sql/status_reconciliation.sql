-- uses: _plan_discipline_elements, history_scd2
WITH plan AS (
    SELECT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS wp_id, json_extract_string(e, '$.status') AS status
    FROM _plan_discipline_elements
), plan_statuses AS (
    SELECT wp_id, list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS plan_statuses
    FROM plan WHERE wp_id IS NOT NULL GROUP BY wp_id
), det AS (
    SELECT id AS wp_id, max(expertise_status) AS detail_status FROM wp_detail WHERE id IS NOT NULL GROUP BY id
), log AS (
    SELECT wp_id, status AS log_status FROM history_scd2 WHERE is_current
), joined AS (
    SELECT coalesce(p.wp_id, d.wp_id, l.wp_id) AS wp_id, coalesce(p.plan_statuses, CAST([] AS VARCHAR[])) AS plan_statuses,
           d.detail_status, l.log_status
    FROM plan_statuses AS p
    FULL OUTER JOIN det AS d ON d.wp_id = p.wp_id
    FULL OUTER JOIN log AS l ON l.wp_id = coalesce(p.wp_id, d.wp_id)
)
SELECT wp_id, plan_statuses, detail_status, log_status
FROM joined
WHERE len(list_distinct(list_concat(plan_statuses, list_filter([detail_status, log_status], lambda x: x IS NOT NULL)))) >= 2
