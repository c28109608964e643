-- uses: stg_online_courses
SELECT DISTINCT id, title, json_extract_string(institution, '$.title') AS institution,
       CAST(nullif(regexp_extract(json_extract_string(t, '$.discipline_section.work_program.discipline_code'),
                                  '[0-9]{1,6}'), '') AS INTEGER) AS discipline_code
FROM (
    SELECT id, title, institution, unnest(json_extract(topic_with_online_course, '$[*]')) AS t
    FROM stg_online_courses WHERE topic_with_online_course IS NOT NULL
) AS x
