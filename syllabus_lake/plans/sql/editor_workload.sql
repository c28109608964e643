-- uses: dds_editors, dds_wp_editor, dds_wp, dds_states
WITH flags AS (
    SELECT w.wp_id, max(CASE WHEN s.state_name = 'одобрено' THEN 1 ELSE 0 END) AS a,
           max(CASE WHEN w.wp_description IS NOT NULL THEN 1 ELSE 0 END) AS n
    FROM dds_wp AS w LEFT JOIN dds_states AS s ON s.id = w.wp_status
    GROUP BY w.wp_id
), links AS (
    SELECT DISTINCT editor_id, wp_id FROM dds_wp_editor WHERE wp_id IS NOT NULL
)
SELECT e.id AS editor_id, e.username, count(l.wp_id) AS disciplines,
       count(l.wp_id) FILTER (WHERE f.a = 1) AS approved, count(l.wp_id) FILTER (WHERE f.n = 1) AS annotated
FROM dds_editors AS e
LEFT JOIN links AS l ON l.editor_id = e.id
LEFT JOIN flags AS f ON f.wp_id = l.wp_id
WHERE e.id IS NOT NULL
GROUP BY e.id, e.username
