-- uses: history_scd2
WITH instants AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2022-09-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS instant
), valid AS (
    SELECT i.instant, h.wp_id, h.description
    FROM instants AS i
    JOIN history_scd2 AS h ON h.valid_from <= i.instant AND (h.valid_to IS NULL OR i.instant < h.valid_to)
), counts AS (
    SELECT instant, count(DISTINCT wp_id) AS disciplines,
           count(DISTINCT CASE WHEN description IS NOT NULL THEN wp_id END) AS annotated
    FROM valid GROUP BY instant
)
SELECT i.instant, coalesce(c.disciplines, 0) AS disciplines, coalesce(c.annotated, 0) AS annotated,
       CASE WHEN coalesce(c.disciplines, 0) > 0 THEN c.annotated / c.disciplines END AS share
FROM instants AS i LEFT JOIN counts AS c ON c.instant = i.instant
