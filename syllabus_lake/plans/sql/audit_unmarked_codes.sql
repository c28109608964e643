-- uses: dds_wp_markup, dds_wp_up, dds_up, dds_wp
SELECT DISTINCT m.discipline_code
FROM dds_wp_markup AS m
WHERE (m.prerequisites = '[]' OR m.outcomes = '[]')
  AND m.id IN (SELECT wp_id FROM dds_wp_up WHERE up_id IN (SELECT id FROM dds_up WHERE selection_year = 2022))
  AND m.id NOT IN (SELECT wp_id FROM dds_wp WHERE wp_status = 4)
