-- Discipline detail within declared lengths and with valid JSON in six columns.
SELECT id, discipline_code, title, description, structural_unit, prerequisites, discipline_sections,
       bibliographic_reference, outcomes, certification_evaluation_tools, expertise_status
FROM wp_detail
WHERE (discipline_code IS NULL OR length(discipline_code) <= 20)
  AND (expertise_status IS NULL OR length(expertise_status) <= 3)
  AND (structural_unit IS NULL OR json_valid(structural_unit))
  AND (prerequisites IS NULL OR json_valid(prerequisites))
  AND (discipline_sections IS NULL OR json_valid(discipline_sections))
  AND (bibliographic_reference IS NULL OR json_valid(bibliographic_reference))
  AND (outcomes IS NULL OR json_valid(outcomes))
  AND (certification_evaluation_tools IS NULL OR json_valid(certification_evaluation_tools))
