-- uses: history_scd2
SELECT wp_id, status, description, valid_from
FROM history_scd2
WHERE valid_from <= TIMESTAMP '2024-01-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2024-01-01 00:00:00' < valid_to)
