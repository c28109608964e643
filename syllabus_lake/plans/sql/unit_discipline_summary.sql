-- uses: dds_units, dds_wp, dds_states, dds_wp_up
WITH per_disc AS (
    SELECT w.unit_id, w.wp_id, max(CASE WHEN s.state_name = 'одобрено' THEN 1 ELSE 0 END) AS a,
           max(CASE WHEN w.wp_description IS NOT NULL THEN 1 ELSE 0 END) AS n
    FROM dds_wp AS w LEFT JOIN dds_states AS s ON s.id = w.wp_status
    WHERE w.wp_id IS NOT NULL AND w.unit_id IS NOT NULL
    GROUP BY w.unit_id, w.wp_id
), counts AS (
    SELECT unit_id, count(*) AS disciplines, count(*) FILTER (WHERE a = 1) AS approved,
           count(*) FILTER (WHERE n = 1) AS annotated
    FROM per_disc GROUP BY unit_id
), plans AS (
    SELECT p.unit_id, count(DISTINCT wu.up_id) AS plans
    FROM per_disc AS p JOIN dds_wp_up AS wu ON wu.wp_id = p.wp_id
    WHERE wu.up_id IS NOT NULL
    GROUP BY p.unit_id
)
SELECT u.id AS unit_id, u.unit_title, coalesce(c.disciplines, 0) AS disciplines, coalesce(c.approved, 0) AS approved,
       coalesce(c.annotated, 0) AS annotated, coalesce(p.plans, 0) AS plans
FROM dds_units AS u LEFT JOIN counts AS c ON c.unit_id = u.id LEFT JOIN plans AS p ON p.unit_id = u.id
