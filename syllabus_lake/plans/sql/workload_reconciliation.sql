-- uses: stg_up_description
SELECT d.id AS op_id, d.ap_isu_id, d.laboriousness, TRY_CAST(trim(h.total_intensity) AS INTEGER) AS total_intensity
FROM up_detail AS d
JOIN stg_up_description AS h ON h.id = d.ap_isu_id
WHERE d.laboriousness IS DISTINCT FROM TRY_CAST(trim(h.total_intensity) AS INTEGER)
