-- All fifteen reports from July 2015 to June 2016 for four newer languages and plain place rules.
WITH commit_rows AS (
    SELECT "commit", struct_extract(author, 'date') AS author_date,
           struct_extract(author, 'tz_offset') AS tz_offset, repo_name
    FROM commit_log
    WHERE struct_extract(author, 'date') >= TIMESTAMP '2015-07-01' AND struct_extract(author, 'date') < TIMESTAMP '2016-07-01'
),
us_commits AS (
    SELECT "commit", unnest(repo_name) AS repo, CAST(author_date AS DATE) AS event_date,
           CASE tz_offset WHEN -480 THEN 'PST' WHEN -420 THEN 'MST' WHEN -360 THEN 'CST' WHEN -300 THEN 'EST' WHEN -240 THEN 'EST' END AS timezone
    FROM commit_rows
    WHERE tz_offset IN (-480, -420, -360, -300, -240)
),
repo_names AS (
    SELECT repo, struct_extract(entry, 'name') AS name
    FROM (SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages)
),
tracked AS (
    SELECT DISTINCT repo, lower(name) AS language
    FROM repo_names
    WHERE lower(name) IN ('python', 'ruby', 'swift', 'typescript')
),
commit_mentions AS (
    SELECT u."commit", u.repo, u.event_date, u.timezone, t.language
    FROM us_commits u JOIN tracked t ON u.repo = t.repo
),
q_rows AS (
    SELECT row_number() OVER () AS rid, id, CAST(creation_date AS DATE) AS event_date,
           owner_user_id, tags
    FROM questions
    WHERE creation_date >= TIMESTAMP '2015-07-01' AND creation_date < TIMESTAMP '2016-07-01'
),
q_tags AS (
    SELECT rid, id, event_date, owner_user_id, lower(unnest(string_split(tags, '|'))) AS tag
    FROM q_rows
),
keywords(keyword, language) AS (VALUES ('python', 'python'), ('ruby', 'ruby'), ('swift', 'swift'), ('typescript', 'typescript')),
q_hits AS (
    SELECT t.rid, t.id, t.event_date, t.owner_user_id, k.language
    FROM q_tags t JOIN keywords k ON contains(t.tag, k.keyword)
),
user_zones AS (
    SELECT id, CASE WHEN contains(location, 'CA') OR contains(location, 'WA') THEN 'PST' WHEN contains(location, 'CO') THEN 'MST'
                    WHEN contains(location, 'TX') THEN 'CST' WHEN contains(location, 'NY') THEN 'EST' END AS timezone
    FROM qa_users
),
question_mentions AS (
    SELECT h.id AS question_id, h.event_date, z.timezone, h.language
    FROM q_hits h JOIN user_zones z ON h.owner_user_id = z.id AND z.timezone IS NOT NULL
),
job_rows AS (
    SELECT uniq_id, date_added, location,
           CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_added, '%m/%d/%Y') AS DATE) END AS event_date,
           list_transform(string_split(lower(sector), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tokens
    FROM job_adverts
),
state_lookup AS (
    SELECT * FROM (
        SELECT substr(value, 1, 2) AS state,
               CASE regexp_replace(split_part(substr(value, 3), ',', 1), '^\s+|\s+$', '', 'g') WHEN 'Pacific Time Zone' THEN 'PST' WHEN 'Mountain Time Zone' THEN 'MST' WHEN 'Central Time Zone' THEN 'CST' WHEN 'Eastern Time Zone' THEN 'EST' END AS timezone
        FROM state_zones)
    WHERE timezone IS NOT NULL
),
job_flags AS (
    SELECT r.uniq_id, r.event_date, s.timezone, tokens
    FROM job_rows r LEFT JOIN state_lookup s ON regexp_extract(r.location, '[^ ]*$') = s.state
    WHERE r.event_date BETWEEN DATE '2015-07-01' AND DATE '2016-06-30'
),
job_mentions AS (
    SELECT uniq_id, event_date, timezone, keyword AS language FROM job_flags JOIN keywords ON list_contains(tokens, keyword)
),
all_mentions AS (
    SELECT 'commits' AS source, event_date, timezone, language FROM commit_mentions
    UNION ALL SELECT 'questions', event_date, timezone, language FROM question_mentions
    UNION ALL SELECT 'jobs', event_date, timezone, language FROM job_mentions
)
SELECT source, 'total' AS dimension, CAST(NULL AS VARCHAR) AS bucket, language, CAST(count(*) AS BIGINT) AS n FROM all_mentions GROUP BY source, language
UNION ALL SELECT source, 'day', strftime(event_date, '%Y-%m-%d'), language, CAST(count(*) AS BIGINT) AS n FROM all_mentions GROUP BY 1, 3, 4
UNION ALL SELECT source, 'month', CAST(month(event_date) AS VARCHAR), language, CAST(count(*) AS BIGINT) AS n FROM all_mentions GROUP BY 1, 3, 4
UNION ALL SELECT source, 'weekday', CASE WHEN source = 'questions' THEN dayname(event_date) ELSE CAST(isodow(event_date) - 1 AS VARCHAR) END, language, CAST(count(*) AS BIGINT) AS n FROM all_mentions GROUP BY 1, 3, 4
UNION ALL SELECT source, 'timezone', timezone, language, CAST(count(*) AS BIGINT) AS n FROM all_mentions WHERE timezone IS NOT NULL GROUP BY 1, 3, 4
