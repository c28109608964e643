-- uses: stg_su_wp, stg_up_description
WITH units AS (
    SELECT DISTINCT fak_id, fak_title FROM stg_su_wp
), faculties AS (
    SELECT DISTINCT faculty_name, CAST(faculty_id AS INTEGER) AS faculty_id FROM stg_up_description
), pairs AS (
    SELECT DISTINCT u.fak_id AS id, u.fak_title AS unit_title, f.faculty_id
    FROM units AS u LEFT JOIN faculties AS f ON f.faculty_name = u.fak_title
)
SELECT id, unit_title, faculty_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY unit_title NULLS LAST, faculty_id NULLS LAST) AS rn
    FROM pairs
) AS p
WHERE rn = 1
