-- uses: _plan_links, _plan_discipline_elements
WITH headers AS (SELECT DISTINCT id AS v FROM up_description WHERE id IS NOT NULL),
plan_refs AS (SELECT DISTINCT ap_isu_id AS v FROM _plan_links WHERE ap_isu_id IS NOT NULL),
plan_disc AS (
    SELECT DISTINCT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS v FROM _plan_discipline_elements
    WHERE TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) IS NOT NULL
),
unit_disc AS (
    SELECT DISTINCT TRY_CAST(json_extract_string(wp_list, '$.id') AS BIGINT) AS v FROM su_wp
    WHERE json_type(CASE WHEN json_valid(wp_list) THEN wp_list END) = 'OBJECT'
),
taught AS (
    SELECT DISTINCT TRY_CAST(json_extract_string(work_programs, '$.id') AS BIGINT) AS v FROM disc_by_year
    WHERE json_type(CASE WHEN json_valid(work_programs) THEN work_programs END) = 'OBJECT'
),
details AS (SELECT DISTINCT id AS v FROM wp_detail WHERE id IS NOT NULL),
tools AS (
    SELECT DISTINCT TRY_CAST(json_extract_string(t, '$.wp_id') AS BIGINT) AS v
    FROM (SELECT unnest(json_extract(body, '$.results[*]')) AS t FROM evaluation_tool_pages
          WHERE json_type(json_extract(CASE WHEN json_valid(body) THEN body END, '$.results')) = 'ARRAY') AS x
),
detail_refs AS (SELECT DISTINCT ap_isu_id AS v FROM up_detail WHERE ap_isu_id IS NOT NULL)
SELECT 'plan_without_header' AS check_name, count(*) AS orphans FROM plan_refs WHERE v NOT IN (SELECT v FROM headers)
UNION ALL SELECT 'header_without_plan', count(*) FROM headers WHERE v NOT IN (SELECT v FROM plan_refs)
UNION ALL SELECT 'discipline_without_unit', count(*) FROM plan_disc WHERE v NOT IN (SELECT v FROM unit_disc WHERE v IS NOT NULL)
UNION ALL SELECT 'taught_without_detail', count(*) FROM taught WHERE v IS NOT NULL AND v NOT IN (SELECT v FROM details)
UNION ALL SELECT 'tool_without_discipline', count(*) FROM tools WHERE v IS NOT NULL AND v NOT IN (SELECT v FROM plan_disc)
UNION ALL SELECT 'detail_without_header', count(*) FROM detail_refs WHERE v NOT IN (SELECT v FROM headers)
