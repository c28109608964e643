-- uses: _plan_links, stg_up_description
SELECT l.id
FROM _plan_links AS l
WHERE l.id < 7256
  AND l.ap_isu_id IN (
      SELECT id FROM stg_up_description
      WHERE (training_period = '2' AND selection_year > '2020') OR (training_period = '4' AND selection_year > '2018'))
ORDER BY l.id
