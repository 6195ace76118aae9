-- Wide commit day report.
WITH commit_rows AS (
    SELECT "commit", struct_extract(author, 'date') AS author_date,
           struct_extract(author, 'tz_offset') AS tz_offset, repo_name
    FROM commit_log
    WHERE struct_extract(author, 'date') >= TIMESTAMP '2016-01-01' AND struct_extract(author, 'date') < TIMESTAMP '2017-01-01'
),
us_commits AS (
    SELECT "commit", unnest(repo_name) AS repo, CAST(author_date AS DATE) AS event_date,
           CASE tz_offset WHEN -480 THEN 'PST' WHEN -420 THEN 'MST' WHEN -360 THEN 'CST' WHEN -300 THEN 'EST' END AS timezone
    FROM commit_rows
    WHERE tz_offset IN (-480, -420, -360, -300)
),
repo_names AS (
    SELECT repo, struct_extract(entry, 'name') AS name
    FROM (SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages)
),
tracked AS (
    SELECT DISTINCT repo, lower(name) AS language
    FROM repo_names
    WHERE lower(name) IN ('javascript', 'sql', 'java', 'c#', 'php', 'python', 'c++', 'c', 'ruby', 'objective-c')
),
commit_mentions AS (
    SELECT u."commit", u.repo, u.event_date, u.timezone, t.language
    FROM us_commits u JOIN tracked t ON u.repo = t.repo
)
SELECT event_date AS date,
       CAST(coalesce(sum(CASE WHEN language = 'javascript' THEN n END), 0) AS BIGINT) AS javascript,
       CAST(coalesce(sum(CASE WHEN language = 'sql' THEN n END), 0) AS BIGINT) AS sql,
       CAST(coalesce(sum(CASE WHEN language = 'java' THEN n END), 0) AS BIGINT) AS java,
       CAST(coalesce(sum(CASE WHEN language = 'c#' THEN n END), 0) AS BIGINT) AS c_sharp,
       CAST(coalesce(sum(CASE WHEN language = 'php' THEN n END), 0) AS BIGINT) AS php,
       CAST(coalesce(sum(CASE WHEN language = 'python' THEN n END), 0) AS BIGINT) AS python,
       CAST(coalesce(sum(CASE WHEN language = 'c++' THEN n END), 0) AS BIGINT) AS cpp,
       CAST(coalesce(sum(CASE WHEN language = 'c' THEN n END), 0) AS BIGINT) AS c,
       CAST(coalesce(sum(CASE WHEN language = 'ruby' THEN n END), 0) AS BIGINT) AS ruby,
       CAST(coalesce(sum(CASE WHEN language = 'objective-c' THEN n END), 0) AS BIGINT) AS objective_c
FROM (SELECT event_date, language, count(*) AS n FROM commit_mentions GROUP BY 1, 2) GROUP BY 1 ORDER BY 1
