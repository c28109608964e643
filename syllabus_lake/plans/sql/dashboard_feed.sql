-- uses: dds_up, dds_levels, dds_units, history_scd2, _discipline_slices
WITH plan_values AS (
    SELECT u.id AS up_id, unnest(['program', 'level', 'plan_unit']) AS slice,
           unnest([u.edu_program_name || ' ' || CAST(u.selection_year AS VARCHAR), l.level_name, un.unit_title]) AS value
    FROM dds_up AS u LEFT JOIN dds_levels AS l ON l.id = u.level_id LEFT JOIN dds_units AS un ON un.id = u.unit_id
), reviewed AS (
    SELECT u.id AS up_id, d.on_check, d.laboriousness, CASE l.level_name WHEN 'бакалавриат' THEN 240 WHEN 'магистратура' THEN 120 END AS norm
    FROM up_detail AS d JOIN dds_up AS u ON u.id = d.ap_isu_id LEFT JOIN dds_levels AS l ON l.id = u.level_id
    WHERE u.selection_year IN (2023, 2024) AND (d.on_check IS NULL OR length(d.on_check) <= 20)
      AND (d.academic_plan_in_field_of_study IS NULL OR json_valid(d.academic_plan_in_field_of_study))
), plan_flags AS (
    SELECT 'plans_approved' AS indicator, up_id, bool_or(coalesce(on_check = 'verified', false)) AS hit FROM reviewed GROUP BY up_id
    UNION ALL
    SELECT 'wrong_workload', up_id, bool_or(laboriousness IS NULL OR laboriousness <> norm) FROM reviewed WHERE norm IS NOT NULL GROUP BY up_id
), instants AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2022-09-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS TIMESTAMP) AS instant
), valid AS (
    SELECT i.instant, h.wp_id, h.description IS NOT NULL AS annotated, coalesce(h.status = 'AC', false) AS approved
    FROM instants AS i JOIN history_scd2 AS h ON h.valid_from <= i.instant AND (h.valid_to IS NULL OR i.instant < h.valid_to)
), discipline_values AS (
    SELECT slice, value, wp_id FROM _discipline_slices
    UNION ALL
    SELECT unnest(['program', 'level', 'plan_unit', 'disc_unit', 'editor', 'academic_year']), NULL, wp_id
    FROM (SELECT DISTINCT wp_id FROM history_scd2 WHERE wp_id NOT IN (SELECT wp_id FROM _discipline_slices)) AS alone
), rows AS (
    SELECT f.indicator, v.slice, v.value, CAST(NULL AS TIMESTAMP) AS instant, f.up_id AS entity, f.hit
    FROM plan_flags AS f JOIN plan_values AS v ON v.up_id = f.up_id
    UNION ALL
    SELECT unnest(['annotated', 'approved']), d.slice, d.value, v.instant, v.wp_id, unnest([v.annotated, v.approved])
    FROM valid AS v JOIN discipline_values AS d ON d.wp_id = v.wp_id
)
SELECT indicator, slice, value, instant, count(DISTINCT entity) AS total, count(DISTINCT CASE WHEN hit THEN entity END) AS hits,
       count(DISTINCT CASE WHEN hit THEN entity END) / count(DISTINCT entity) AS share
FROM rows GROUP BY indicator, slice, value, instant
