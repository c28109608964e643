WITH captures AS (
    SELECT wp_id, captured_at, status, description
    FROM (
        SELECT *, row_number() OVER (PARTITION BY wp_id, captured_at
                                     ORDER BY received_at DESC, status DESC NULLS LAST, description DESC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM wp_status_log) AS d
    ) AS r
    WHERE rn = 1
), flagged AS (
    SELECT *, lag(status) OVER w AS prev_status, lag(description) OVER w AS prev_description,
           row_number() OVER w AS n
    FROM captures
    WINDOW w AS (PARTITION BY wp_id ORDER BY captured_at)
), starts AS (
    SELECT wp_id, status, description, captured_at AS valid_from
    FROM flagged
    WHERE n = 1 OR status IS DISTINCT FROM prev_status OR description IS DISTINCT FROM prev_description
), bounded AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY wp_id ORDER BY valid_from) AS valid_to FROM starts
)
SELECT wp_id, status, description, valid_from, valid_to, valid_to IS NULL AS is_current FROM bounded
