-- Latest fetch of every discipline's markup.
SELECT id, title, discipline_code, prerequisites, outcomes
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
    FROM wp_markup
) AS m
WHERE rn = 1
