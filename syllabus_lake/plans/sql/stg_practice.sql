-- Internship rows within the declared column lengths.
SELECT *
FROM practice
WHERE (discipline_code IS NULL OR length(discipline_code) <= 20)
  AND (language IS NULL OR length(language) <= 20)
  AND (ze_v_sem IS NULL OR length(ze_v_sem) <= 30)
  AND (practice_base IS NULL OR length(practice_base) <= 20)
