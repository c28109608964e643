-- Review state of plan records above 7290 with on_check of at most 20 characters and valid JSON.
SELECT id, ap_isu_id, on_check, laboriousness, academic_plan_in_field_of_study
FROM up_detail
WHERE id > 7290
  AND (on_check IS NULL OR length(on_check) <= 20)
  AND (academic_plan_in_field_of_study IS NULL OR json_valid(academic_plan_in_field_of_study))
