WITH parsed AS (
    SELECT CAST(fetched_at AS DATE) AS fetch_date, fetched_at, page,
           TRY_CAST(json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.count') AS BIGINT) AS cnt,
           CASE WHEN json_type(json_extract(CASE WHEN json_valid(body) THEN body END, '$.results')) = 'ARRAY'
                THEN json_extract(body, '$.results[*]') END AS results
    FROM evaluation_tool_pages
), per_fetch AS (
    SELECT fetch_date, arg_min(cnt, fetched_at) FILTER (WHERE cnt IS NOT NULL) AS reported_count,
           CAST(count(*) FILTER (WHERE results IS NULL) AS INTEGER) AS error_pages
    FROM parsed GROUP BY fetch_date
), expected AS (
    SELECT *, CAST(CASE WHEN reported_count > 0 THEN ceil(reported_count / 10) ELSE 0 END AS INTEGER) AS expected_pages
    FROM per_fetch
), per_page AS (
    SELECT fetch_date, page, arg_min(len(results), fetched_at) AS n
    FROM parsed WHERE results IS NOT NULL GROUP BY fetch_date, page
), pages AS (
    SELECT p.fetch_date, CAST(count(*) AS INTEGER) AS distinct_pages, CAST(sum(p.n) AS BIGINT) AS records,
           count(*) FILTER (WHERE p.page BETWEEN 1 AND e.expected_pages) AS present
    FROM per_page AS p JOIN expected AS e ON e.fetch_date = p.fetch_date GROUP BY p.fetch_date
), repeated AS (
    SELECT fetch_date, CAST(count(*) AS INTEGER) AS repeated_pages
    FROM (SELECT fetch_date, page FROM parsed GROUP BY fetch_date, page HAVING count(*) > 1) AS r GROUP BY fetch_date
), tools AS (
    SELECT fetch_date, count(DISTINCT TRY_CAST(json_extract_string(t, '$.id') AS BIGINT)) AS distinct_tools
    FROM (SELECT fetch_date, unnest(results) AS t FROM parsed WHERE results IS NOT NULL) AS x GROUP BY fetch_date
)
SELECT e.fetch_date, e.reported_count, e.expected_pages, coalesce(p.distinct_pages, 0) AS distinct_pages,
       CAST(e.expected_pages - coalesce(p.present, 0) AS INTEGER) AS missing_pages,
       coalesce(r.repeated_pages, 0) AS repeated_pages, e.error_pages, coalesce(p.records, 0) AS records,
       coalesce(t.distinct_tools, 0) AS distinct_tools
FROM expected AS e
LEFT JOIN pages AS p ON p.fetch_date = e.fetch_date
LEFT JOIN repeated AS r ON r.fetch_date = e.fetch_date
LEFT JOIN tools AS t ON t.fetch_date = e.fetch_date
