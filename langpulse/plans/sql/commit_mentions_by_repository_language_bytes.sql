-- Commit mentions per day, zone and language, weighted by the language's part of the repository's bytes.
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
),
sizes AS (
    SELECT repo, lower(struct_extract(entry, 'name')) AS language,
           greatest(coalesce(struct_extract(entry, 'bytes'), 0), 0) AS bytes
    FROM (SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages)
),
totals AS (SELECT repo, sum(bytes) AS total FROM sizes GROUP BY ALL),
parts AS (SELECT repo, language, sum(bytes) AS bytes FROM sizes GROUP BY ALL)
SELECT m.event_date, m.timezone, m.language, count(*) AS mentions,
       sum(CASE WHEN t.total > 0 THEN p.bytes::DOUBLE / t.total ELSE 0 END) AS weighted
FROM commit_mentions m JOIN totals t ON m.repo = t.repo
JOIN parts p ON m.repo = p.repo AND m.language = p.language
GROUP BY ALL
