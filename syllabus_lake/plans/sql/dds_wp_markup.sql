-- uses: stg_wp_markup
SELECT id, title, discipline_code, prerequisites, outcomes,
       CAST(CASE WHEN json_type(CASE WHEN json_valid(prerequisites) THEN prerequisites END) = 'ARRAY'
                 THEN json_array_length(prerequisites) END AS SMALLINT) AS prerequisites_cnt,
       CAST(CASE WHEN json_type(CASE WHEN json_valid(outcomes) THEN outcomes END) = 'ARRAY'
                 THEN json_array_length(outcomes) END AS SMALLINT) AS outcomes_cnt
FROM stg_wp_markup
