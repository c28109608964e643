-- uses: dds_up_status
SELECT selection_year, count(DISTINCT up_id) AS plans,
       count(DISTINCT CASE WHEN on_check = 'verified' THEN up_id END) AS approved,
       count(DISTINCT CASE WHEN on_check = 'verified' THEN up_id END) / count(DISTINCT up_id) AS share
FROM dds_up_status
WHERE selection_year IN (2023, 2024)
GROUP BY selection_year
