-- uses: stg_evaluation_tools
SELECT wp_id, count(*) AS tools, count(*) FILTER (WHERE check_point) AS check_points,
       count(DISTINCT type) AS types, max(max) AS max_points
FROM stg_evaluation_tools
WHERE wp_id IS NOT NULL
GROUP BY wp_id
