-- uses: dds_wp_markup, dds_wp_up, dds_up
SELECT count(DISTINCT m.discipline_code) AS count
FROM dds_wp_markup AS m
WHERE (m.prerequisites = '[]' OR m.outcomes = '[]')
  AND m.id IN (SELECT wp_id FROM dds_wp_up WHERE up_id IN (SELECT id FROM dds_up WHERE selection_year = 2022))
