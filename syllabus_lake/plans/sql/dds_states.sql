-- uses: _stg_wp_elements
WITH codes AS (
    SELECT DISTINCT json_extract_string(e, '$.status') AS cop_state FROM _stg_wp_elements
), labelled AS (
    SELECT cop_state,
           CASE cop_state WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив' WHEN 'EX' THEN 'на экспертизе'
                          WHEN 'RE' THEN 'на доработке' ELSE 'в работе' END AS state_name
    FROM codes
), per_label AS (
    SELECT state_name, min(cop_state) AS cop_state FROM labelled GROUP BY state_name
)
SELECT CAST(row_number() OVER (ORDER BY cop_state NULLS LAST) AS INTEGER) AS id, cop_state, state_name
FROM per_label
