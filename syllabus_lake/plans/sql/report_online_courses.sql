-- uses: dds_online_courses, dds_wp, dds_wp_up, dds_up
SELECT DISTINCT u.id, u.edu_program_name, u.selection_year, w.discipline_code, w.wp_title,
       oc.title AS online_course_title, oc.institution
FROM dds_online_courses AS oc
JOIN dds_wp AS w ON TRY_CAST(w.discipline_code AS BIGINT) = oc.discipline_code
JOIN dds_wp_up AS wu ON wu.wp_id = w.wp_id
JOIN dds_up AS u ON u.id = wu.up_id
ORDER BY u.id NULLS LAST, w.discipline_code NULLS LAST
