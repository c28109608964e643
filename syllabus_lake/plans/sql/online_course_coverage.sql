-- uses: dds_up, dds_wp_up, dds_wp, dds_online_courses
WITH covered AS (
    SELECT DISTINCT w.wp_id FROM dds_wp AS w
    WHERE TRY_CAST(w.discipline_code AS BIGINT) IN (SELECT discipline_code FROM dds_online_courses WHERE discipline_code IS NOT NULL)
), links AS (
    SELECT DISTINCT up_id, wp_id FROM dds_wp_up WHERE up_id IS NOT NULL AND wp_id IS NOT NULL
), per_plan AS (
    SELECT l.up_id, count(*) AS disciplines, count(c.wp_id) AS covered
    FROM links AS l LEFT JOIN covered AS c ON c.wp_id = l.wp_id GROUP BY l.up_id
)
SELECT u.id AS up_id, u.selection_year, coalesce(p.disciplines, 0) AS disciplines, coalesce(p.covered, 0) AS covered,
       CASE WHEN coalesce(p.disciplines, 0) > 0 THEN p.covered / p.disciplines END AS share
FROM dds_up AS u LEFT JOIN per_plan AS p ON p.up_id = u.id
