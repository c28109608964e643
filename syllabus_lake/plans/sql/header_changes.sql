WITH dated AS (
    SELECT *, CAST(fetched_at AS DATE) AS fetch_date FROM up_description
), days AS (
    SELECT max(fetch_date) AS d2, (SELECT max(fetch_date) FROM dated WHERE fetch_date < (SELECT max(fetch_date) FROM dated)) AS d1
    FROM dated
), snap AS (
    SELECT * FROM (
        SELECT dated.*, row_number() OVER (PARTITION BY id, fetch_date ORDER BY fetched_at DESC) AS rn FROM dated
    ) AS x WHERE rn = 1
), o AS (SELECT * FROM snap WHERE fetch_date = (SELECT d1 FROM days)),
n AS (SELECT * FROM snap WHERE fetch_date = (SELECT d2 FROM days)),
both_sides AS (
    SELECT coalesce(n.id, o.id) AS id, o.id IS NOT NULL AS in_old, n.id IS NOT NULL AS in_new,
           list_filter([
               CASE WHEN o.plan_type IS DISTINCT FROM n.plan_type THEN 'plan_type' END,
               CASE WHEN o.direction_id IS DISTINCT FROM n.direction_id THEN 'direction_id' END,
               CASE WHEN o.ns_id IS DISTINCT FROM n.ns_id THEN 'ns_id' END,
               CASE WHEN o.direction_code IS DISTINCT FROM n.direction_code THEN 'direction_code' END,
               CASE WHEN o.direction_name IS DISTINCT FROM n.direction_name THEN 'direction_name' END,
               CASE WHEN o.edu_program_id IS DISTINCT FROM n.edu_program_id THEN 'edu_program_id' END,
               CASE WHEN o.edu_program_name IS DISTINCT FROM n.edu_program_name THEN 'edu_program_name' END,
               CASE WHEN o.faculty_id IS DISTINCT FROM n.faculty_id THEN 'faculty_id' END,
               CASE WHEN o.faculty_name IS DISTINCT FROM n.faculty_name THEN 'faculty_name' END,
               CASE WHEN o.training_period IS DISTINCT FROM n.training_period THEN 'training_period' END,
               CASE WHEN o.university_partner IS DISTINCT FROM n.university_partner THEN 'university_partner' END,
               CASE WHEN o.up_country IS DISTINCT FROM n.up_country THEN 'up_country' END,
               CASE WHEN o.lang IS DISTINCT FROM n.lang THEN 'lang' END,
               CASE WHEN o.military_department IS DISTINCT FROM n.military_department THEN 'military_department' END,
               CASE WHEN o.total_intensity IS DISTINCT FROM n.total_intensity THEN 'total_intensity' END,
               CASE WHEN o.ognp_id IS DISTINCT FROM n.ognp_id THEN 'ognp_id' END,
               CASE WHEN o.ognp_name IS DISTINCT FROM n.ognp_name THEN 'ognp_name' END,
               CASE WHEN o.selection_year IS DISTINCT FROM n.selection_year THEN 'selection_year' END,
               CASE WHEN o.disciplines_blocks IS DISTINCT FROM n.disciplines_blocks THEN 'disciplines_blocks' END
           ], lambda x: x IS NOT NULL) AS changed
    FROM o FULL OUTER JOIN n ON o.id = n.id
    WHERE (SELECT d1 FROM days) IS NOT NULL
)
SELECT id,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change_type,
       CASE WHEN in_old AND in_new THEN changed ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM both_sides
WHERE NOT in_old OR NOT in_new OR len(changed) > 0
