-- uses: dds_up, dds_wp_up
WITH taught AS (
    SELECT u.edu_program_id, u.selection_year, list_sort(list(DISTINCT w.wp_id)) AS ids
    FROM dds_up AS u JOIN dds_wp_up AS w ON w.up_id = u.id
    WHERE u.edu_program_id IS NOT NULL AND u.selection_year IS NOT NULL AND w.wp_id IS NOT NULL
    GROUP BY u.edu_program_id, u.selection_year
), pairs AS (
    SELECT *, lag(selection_year) OVER w AS previous_year, lag(ids) OVER w AS old
    FROM taught WINDOW w AS (PARTITION BY edu_program_id ORDER BY selection_year)
)
SELECT edu_program_id, selection_year, previous_year, len(list_intersect(ids, old)) AS kept,
       list_filter(ids, lambda x: NOT list_contains(old, x)) AS added,
       list_filter(old, lambda x: NOT list_contains(ids, x)) AS removed
FROM pairs WHERE previous_year IS NOT NULL
