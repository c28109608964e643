-- uses: _plan_discipline_elements, stg_wp_markup
SELECT DISTINCT json_extract_string(e, '$.discipline_code') AS discipline_code
FROM _plan_discipline_elements
WHERE json_extract_string(e, '$.discipline_code') > (SELECT CAST(max(discipline_code) AS VARCHAR) FROM stg_wp_markup)
ORDER BY discipline_code
