SELECT id AS op_id FROM work_programs WHERE id > 7290 ORDER BY op_id
