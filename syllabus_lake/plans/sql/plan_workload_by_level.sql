-- uses: dds_up, dds_levels
WITH rows AS (
    SELECT DISTINCT d.id AS op_id, u.id AS up_id, l.level_name, u.selection_year, d.laboriousness
    FROM up_detail AS d
    JOIN dds_up AS u ON u.id = d.ap_isu_id
    LEFT JOIN dds_levels AS l ON l.id = u.level_id
    WHERE (d.on_check IS NULL OR length(d.on_check) <= 20)
      AND (d.academic_plan_in_field_of_study IS NULL OR json_valid(d.academic_plan_in_field_of_study))
)
SELECT level_name, selection_year, CASE level_name WHEN 'бакалавриат' THEN 240 WHEN 'магистратура' THEN 120 END AS norm,
       count(DISTINCT up_id) AS plans, count(*) - count(laboriousness) AS no_workload,
       min(laboriousness) AS min_workload, median(laboriousness) AS median_workload, max(laboriousness) AS max_workload
FROM rows
GROUP BY level_name, selection_year
