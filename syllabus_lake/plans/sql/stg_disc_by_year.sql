-- Taught disciplines of the 2022/2023 year whose work_programs cell is a JSON object.
SELECT id, ap_isu_id, title, work_programs, academic_year
FROM disc_by_year
WHERE academic_year = '2022/2023'
  AND json_type(CASE WHEN json_valid(work_programs) THEN work_programs END) = 'OBJECT'
