WITH rows AS (
    SELECT CAST(fetched_at AS DATE) AS fetch_date, id,
           coalesce(json_type(CASE WHEN json_valid(prerequisites) THEN prerequisites END) = 'ARRAY'
                    AND json_array_length(prerequisites) > 0
                    AND json_type(CASE WHEN json_valid(outcomes) THEN outcomes END) = 'ARRAY'
                    AND json_array_length(outcomes) > 0, false) AS complete
    FROM wp_markup
    WHERE id IS NOT NULL
)
SELECT fetch_date, count(DISTINCT id) AS disciplines, count(DISTINCT CASE WHEN complete THEN id END) AS complete,
       CASE WHEN count(DISTINCT id) > 0 THEN count(DISTINCT CASE WHEN complete THEN id END) / count(DISTINCT id) END AS share
FROM rows
GROUP BY fetch_date
