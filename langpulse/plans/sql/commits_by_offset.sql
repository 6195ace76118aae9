-- Commit extract rows per author offset.
WITH commit_rows AS (
    SELECT "commit", struct_extract(author, 'date') AS author_date,
           struct_extract(author, 'tz_offset') AS tz_offset, repo_name
    FROM commit_log
    WHERE struct_extract(author, 'date') >= TIMESTAMP '2016-01-01' AND struct_extract(author, 'date') < TIMESTAMP '2017-01-01'
),
commit_extract AS (
    SELECT author_date, unnest(repo_name) AS repo_name_group, tz_offset AS author_tz_offset
    FROM commit_rows
)
SELECT author_tz_offset AS tz_offset, CASE author_tz_offset WHEN -480 THEN 'PST' WHEN -420 THEN 'MST' WHEN -360 THEN 'CST' WHEN -300 THEN 'EST' END AS timezone, CAST(count(*) AS BIGINT) AS commits
FROM commit_extract GROUP BY author_tz_offset
