-- uses: dds_up, dds_levels, dds_units, dds_wp_up, dds_wp, dds_wp_editor
WITH facts AS (
    SELECT DISTINCT up_id, wp_id FROM dds_wp_up
    WHERE up_id IS NOT NULL AND wp_id IS NOT NULL AND up_id IN (SELECT id FROM dds_up)
), plan_attrs AS (
    SELECT u.id AS up_id, u.edu_program_name || ' ' || CAST(u.selection_year AS VARCHAR) AS program,
           l.level_name AS level, un.unit_title AS plan_unit
    FROM dds_up AS u LEFT JOIN dds_levels AS l ON l.id = u.level_id LEFT JOIN dds_units AS un ON un.id = u.unit_id
), taught AS (
    SELECT DISTINCT ap_isu_id AS up_id, TRY_CAST(json_extract_string(work_programs, '$.id') AS BIGINT) AS wp_id,
           academic_year AS value
    FROM disc_by_year
    WHERE json_type(CASE WHEN json_valid(work_programs) THEN work_programs END) = 'OBJECT'
), by_up AS (
    SELECT up_id, 'program' AS slice, program AS value FROM plan_attrs
    UNION SELECT up_id, 'level', level FROM plan_attrs
    UNION SELECT up_id, 'plan_unit', plan_unit FROM plan_attrs
), by_wp AS (
    SELECT w.wp_id, 'disc_unit' AS slice, un.unit_title AS value FROM dds_wp AS w JOIN dds_units AS un ON un.id = w.unit_id
    UNION SELECT wp_id, 'editor', CAST(editor_id AS VARCHAR) FROM dds_wp_editor
), slice_names AS (
    SELECT unnest(['program', 'level', 'plan_unit', 'disc_unit', 'editor', 'academic_year']) AS slice
), tagged AS (
    SELECT f.up_id, f.wp_id, b.slice, b.value FROM facts AS f JOIN by_up AS b ON b.up_id = f.up_id
    UNION ALL
    SELECT f.up_id, f.wp_id, b.slice, b.value FROM facts AS f JOIN by_wp AS b ON b.wp_id = f.wp_id
    UNION ALL
    SELECT f.up_id, f.wp_id, 'academic_year', t.value FROM facts AS f JOIN taught AS t ON t.up_id = f.up_id AND t.wp_id = f.wp_id
), untagged AS (
    SELECT f.up_id, f.wp_id, s.slice, CAST(NULL AS VARCHAR) AS value
    FROM facts AS f, slice_names AS s
    WHERE NOT EXISTS (SELECT 1 FROM tagged AS t WHERE t.up_id = f.up_id AND t.wp_id = f.wp_id AND t.slice = s.slice)
), everything AS (
    SELECT * FROM tagged UNION ALL SELECT * FROM untagged
)
SELECT DISTINCT slice, value, wp_id FROM everything
