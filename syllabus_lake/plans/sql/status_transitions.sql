-- uses: history_scd2
WITH pairs AS (
    SELECT wp_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
    FROM history_scd2
    WINDOW w AS (PARTITION BY wp_id ORDER BY valid_from)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT wp_id) AS disciplines
FROM pairs
WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
