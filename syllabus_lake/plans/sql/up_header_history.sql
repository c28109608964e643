WITH fetches AS (
    SELECT DISTINCT id, fetched_at, edu_program_name, faculty_name, direction_code, training_period, total_intensity,
           selection_year
    FROM up_description
), flagged AS (
    SELECT *, row_number() OVER w AS n,
           lag(edu_program_name) OVER w AS p1, lag(faculty_name) OVER w AS p2, lag(direction_code) OVER w AS p3,
           lag(training_period) OVER w AS p4, lag(total_intensity) OVER w AS p5, lag(selection_year) OVER w AS p6
    FROM fetches
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
), starts AS (
    SELECT id, edu_program_name, faculty_name, direction_code, training_period, total_intensity, selection_year,
           fetched_at AS valid_from
    FROM flagged
    WHERE n = 1 OR edu_program_name IS DISTINCT FROM p1 OR faculty_name IS DISTINCT FROM p2
       OR direction_code IS DISTINCT FROM p3 OR training_period IS DISTINCT FROM p4
       OR total_intensity IS DISTINCT FROM p5 OR selection_year IS DISTINCT FROM p6
), bounded AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to FROM starts
)
SELECT id, edu_program_name, faculty_name, direction_code, training_period, total_intensity, selection_year,
       valid_from, valid_to, valid_to IS NULL AS is_current
FROM bounded
