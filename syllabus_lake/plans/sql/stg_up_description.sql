-- Latest fetch of every plan header, without the nested blocks.
SELECT id, plan_type, direction_id, ns_id, direction_code, direction_name, edu_program_id, edu_program_name,
       faculty_id, faculty_name, training_period, university_partner, up_country, lang, military_department,
       total_intensity, ognp_id, ognp_name, selection_year
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM up_description
) AS h
WHERE rn = 1
