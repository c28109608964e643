-- uses: dds_up_status
WITH normed AS (
    SELECT *, CASE level_name WHEN 'бакалавриат' THEN 240 WHEN 'магистратура' THEN 120 END AS norm
    FROM dds_up_status
    WHERE selection_year IN (2023, 2024)
)
SELECT selection_year, count(DISTINCT up_id) AS plans,
       count(DISTINCT CASE WHEN laboriousness IS NULL OR laboriousness <> norm THEN up_id END) AS wrong,
       count(DISTINCT CASE WHEN laboriousness IS NULL OR laboriousness <> norm THEN up_id END)
           / count(DISTINCT up_id) AS share
FROM normed
WHERE norm IS NOT NULL
GROUP BY selection_year
