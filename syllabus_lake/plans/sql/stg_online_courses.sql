-- Courses whose institution is NULL or an object and whose topics are NULL or an array.
SELECT id, institution, title, topic_with_online_course
FROM online_courses
WHERE (institution IS NULL OR json_type(CASE WHEN json_valid(institution) THEN institution END) = 'OBJECT')
  AND (topic_with_online_course IS NULL
       OR json_type(CASE WHEN json_valid(topic_with_online_course) THEN topic_with_online_course END) = 'ARRAY')
