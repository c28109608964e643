-- uses: stg_up_description
WITH periods AS (
    SELECT DISTINCT training_period,
           CASE WHEN training_period = '2' THEN 'магистратура'
                WHEN training_period = '4' THEN 'бакалавриат' ELSE 'специалитет' END AS level_name
    FROM stg_up_description
), per_level AS (
    SELECT level_name, min(training_period) AS training_period FROM periods GROUP BY level_name
)
SELECT CAST(row_number() OVER (ORDER BY training_period NULLS LAST) AS INTEGER) AS id, training_period, level_name
FROM per_level
