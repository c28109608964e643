-- uses: _discipline_slices, dds_wp, dds_states
WITH approved AS (
    SELECT w.wp_id, max(CASE WHEN s.state_name = 'одобрено' THEN 1 ELSE 0 END) AS a
    FROM dds_wp AS w JOIN dds_states AS s ON s.id = w.wp_status GROUP BY w.wp_id
)
SELECT e.slice, e.value, count(*) AS disciplines, count(*) FILTER (WHERE a.a = 1) AS approved,
       count(*) FILTER (WHERE a.a = 1) / count(*) AS share
FROM _discipline_slices AS e LEFT JOIN approved AS a ON a.wp_id = e.wp_id
GROUP BY e.slice, e.value
