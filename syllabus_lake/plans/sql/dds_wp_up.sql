-- uses: stg_work_programs
WITH r AS (
    SELECT id,
           coalesce(list_transform(json_extract(wp_in_academic_plan, '$[*]'),
                                   lambda x: TRY_CAST(json_extract_string(x, '$.id') AS BIGINT)), []) AS w,
           coalesce(list_transform(json_extract(academic_plan_in_field_of_study, '$[*]'),
                                   lambda x: TRY_CAST(json_extract_string(x, '$.ap_isu_id') AS BIGINT)), []) AS p
    FROM stg_work_programs
), positions AS (
    SELECT id, w[i] AS wp_id
    FROM (SELECT id, w, unnest(range(1, greatest(len(w), len(p)) + 1)) AS i FROM r) AS x
), plan_ids AS (
    SELECT id, unnest(p) AS up_id FROM r
)
SELECT positions.wp_id, plan_ids.up_id FROM positions JOIN plan_ids ON plan_ids.id = positions.id
