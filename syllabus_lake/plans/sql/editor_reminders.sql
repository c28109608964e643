-- uses: taught_discipline_counts, dds_wp, dds_states, dds_wp_markup, stg_evaluation_tools, dds_wp_editor, dds_editors
WITH due AS (
    SELECT t.wp_id, t.plans, list_filter([
        CASE WHEN NOT EXISTS (SELECT 1 FROM dds_wp AS w JOIN dds_states AS s ON s.id = w.wp_status
                              WHERE w.wp_id = t.wp_id AND s.state_name = 'одобрено') THEN 'approval' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM dds_wp AS w WHERE w.wp_id = t.wp_id AND w.wp_description IS NOT NULL) THEN 'annotation' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM dds_wp_markup AS m WHERE m.id = t.wp_id AND m.prerequisites_cnt > 0) THEN 'prerequisites' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM dds_wp_markup AS m WHERE m.id = t.wp_id AND m.outcomes_cnt > 0) THEN 'outcomes' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM stg_evaluation_tools AS e WHERE e.wp_id = t.wp_id) THEN 'tools' END
    ], lambda g: g IS NOT NULL) AS gaps
    FROM taught_discipline_counts AS t
    WHERE t.academic_year = '2024/2025' AND t.wp_id IS NOT NULL
)
SELECT p.editor_id, e.email, d.wp_id, d.plans, d.gaps
FROM due AS d
LEFT JOIN (SELECT DISTINCT wp_id, editor_id FROM dds_wp_editor WHERE editor_id IS NOT NULL) AS p ON p.wp_id = d.wp_id
LEFT JOIN dds_editors AS e ON e.id = p.editor_id
WHERE len(d.gaps) > 0
