-- uses: stg_up_description
WITH triples AS (
    SELECT DISTINCT CAST(direction_id AS INTEGER) AS direction_id, direction_code, direction_name
    FROM stg_up_description
), winners AS (
    SELECT direction_id, direction_code, direction_name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY direction_code
                                     ORDER BY direction_id NULLS LAST, direction_name NULLS LAST) AS rn
        FROM triples WHERE direction_code IS NOT NULL
    ) AS t
    WHERE rn = 1
    UNION ALL
    SELECT direction_id, direction_code, direction_name FROM triples WHERE direction_code IS NULL
)
SELECT CAST(row_number() OVER (ORDER BY direction_code NULLS LAST, direction_id NULLS LAST,
                                        direction_name NULLS LAST) AS INTEGER) AS id,
       direction_id, direction_code, direction_name
FROM winners
