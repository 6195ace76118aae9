-- Repositories behind the strongest commit spike.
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
, days AS (SELECT event_date, language, CAST(count(*) AS BIGINT) AS n FROM commit_mentions GROUP BY 1, 2),
spikes AS (SELECT event_date, language, n, median(n) OVER (PARTITION BY language) AS median_n FROM days),
top AS (SELECT event_date, language FROM spikes WHERE n > 3 * median_n ORDER BY n / median_n DESC, event_date, language LIMIT 1)
SELECT m.event_date, m.language, m.repo, CAST(count(*) AS BIGINT) AS cnt
FROM commit_mentions m JOIN top t ON m.event_date = t.event_date AND m.language = t.language
GROUP BY 1, 2, 3 ORDER BY cnt DESC, repo
