-- All three sources' mentions.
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
q_rows AS (
    SELECT row_number() OVER () AS rid, id, CAST(creation_date AS DATE) AS event_date,
           owner_user_id, tags
    FROM questions
    WHERE creation_date >= TIMESTAMP '2016-01-01' AND creation_date < TIMESTAMP '2017-01-01'
),
q_tags AS (
    SELECT rid, id, event_date, owner_user_id, lower(unnest(string_split(tags, '|'))) AS tag
    FROM q_rows
),
keywords(keyword, language) AS (VALUES ('javascript', 'javascript'), ('sql', 'sql'), ('java', 'java'), ('c#', 'c#'), ('php', 'php'), ('python', 'python'), ('c++', 'c++'), ('js', 'javascript'), ('ruby', 'ruby'), ('objective-c', 'objective-c')),
q_hits AS (
    SELECT t.rid, t.id, t.event_date, t.owner_user_id, k.language
    FROM q_tags t JOIN keywords k ON contains(t.tag, k.keyword)
    UNION ALL
    SELECT t.rid, t.id, t.event_date, t.owner_user_id, 'c' AS language
    FROM q_tags t, range(10)
    WHERE regexp_replace(t.tag, '^\s+|\s+$', '', 'g') = 'c'
),
us_users AS (
    SELECT id, location FROM qa_users
    WHERE location IS NOT NULL AND (contains(location, 'washington') OR contains(location, 'regon') OR contains(location, 'california') OR contains(location, 'nevada') OR contains(location, 'montana') OR contains(location, 'Idaho') OR contains(location, 'utah') OR contains(location, 'Arizona') OR contains(location, 'new mexico') OR contains(location, 'colorado') OR contains(location, 'wyoming') OR contains(location, 'dakota') OR contains(location, 'nebraska') OR contains(location, 'kansas') OR contains(location, 'oklahoma') OR contains(location, 'texas') OR contains(location, 'minnesota') OR contains(location, 'iowa') OR contains(location, 'missouri') OR contains(location, 'arkansas') OR contains(location, 'louisiana') OR contains(location, 'wisconsin') OR contains(location, 'illinois') OR contains(location, 'tennessee') OR contains(location, 'alabama') OR contains(location, 'mississippi') OR contains(location, 'Michigan') OR contains(location, 'Indiana') OR contains(location, 'virginia') OR contains(location, 'Ohio') OR contains(location, 'Pennsylvania') OR contains(location, 'New York') OR contains(location, 'Vermont') OR contains(location, 'Maine') OR contains(location, 'New Hampshire') OR contains(location, 'Massachusetts') OR contains(location, 'Rhode Island') OR contains(location, 'Connecticut') OR contains(location, 'New Jersey') OR contains(location, 'Delaware') OR contains(location, 'Maryland') OR contains(location, 'District of Columbia') OR contains(location, 'georgia') OR contains(location, 'florida') OR contains(location, 'carolina') OR contains(location, 'Kentucky') OR contains(location, 'hawaii') OR contains(location, 'alaska') OR contains(location, 'AL') OR contains(location, 'AK') OR contains(location, 'AZ') OR contains(location, 'AR') OR contains(location, 'CA') OR contains(location, 'CO') OR contains(location, 'CT') OR contains(location, 'DE') OR contains(location, 'FL') OR contains(location, 'GA') OR contains(location, 'HI') OR contains(location, 'ID') OR contains(location, 'IL') OR contains(location, 'IN') OR contains(location, 'IA') OR contains(location, 'KS') OR contains(location, 'KY') OR contains(location, 'LA') OR contains(location, 'ME') OR contains(location, 'MD') OR contains(location, 'MA') OR contains(location, 'MI') OR contains(location, 'MN') OR contains(location, 'MS') OR contains(location, 'MO') OR contains(location, 'MTNE') OR contains(location, 'NV') OR contains(location, 'NH') OR contains(location, 'NJ') OR contains(location, 'NM') OR contains(location, 'NY') OR contains(location, 'NC') OR contains(location, 'ND') OR contains(location, 'OH') OR contains(location, 'OK') OR contains(location, 'OR') OR contains(location, 'PA') OR contains(location, 'RI') OR contains(location, 'SC') OR contains(location, 'SD') OR contains(location, 'TN') OR contains(location, 'TX') OR contains(location, 'UT') OR contains(location, 'VT') OR contains(location, 'VA') OR contains(location, 'WA') OR contains(location, 'WV') OR contains(location, 'WI') OR contains(location, 'WY'))
),
user_zones AS (
    SELECT id, CASE WHEN (contains(location, 'washington') OR contains(location, 'regon') OR contains(location, 'california') OR contains(location, 'nevada')) THEN 'PST' WHEN (contains(location, 'montana') OR contains(location, 'idaho') OR contains(location, 'utah') OR contains(location, 'arizona') OR contains(location, 'new mexico') OR contains(location, 'colorado') OR contains(location, 'wyoming')) THEN 'MST' WHEN (contains(location, 'dakota') OR contains(location, 'nebraska') OR contains(location, 'kansas') OR contains(location, 'oklahoma') OR contains(location, 'texas') OR contains(location, 'minnesota') OR contains(location, 'iowa') OR contains(location, 'missouri') OR contains(location, 'arkansas') OR contains(location, 'louisiana') OR contains(location, 'wisconsin') OR contains(location, 'illinois') OR contains(location, 'tennessee') OR contains(location, 'alabama') OR contains(location, 'mississippi')) THEN 'CST' WHEN (contains(location, 'michigan') OR contains(location, 'indiana') OR contains(location, 'virginia') OR contains(location, 'ohio') OR contains(location, 'pennsylvania') OR contains(location, 'new york') OR contains(location, 'vermont') OR contains(location, 'maine') OR contains(location, 'new hampshire') OR contains(location, 'massachusetts') OR contains(location, 'rhode island') OR contains(location, 'connecticut') OR contains(location, 'new jersey') OR contains(location, 'delaware') OR contains(location, 'maryland') OR contains(location, 'district of columbia') OR contains(location, 'georgia') OR contains(location, 'florida') OR contains(location, 'carolina') OR contains(location, 'kentucky')) THEN 'EST' WHEN (contains(location, 'CA') OR contains(location, 'NV') OR contains(location, 'OR') OR contains(location, 'WA')) THEN 'PST' WHEN (contains(location, 'AR') OR contains(location, 'AL') OR contains(location, 'FL') OR contains(location, 'IL') OR contains(location, 'IA') OR contains(location, 'KS') OR contains(location, 'KY') OR contains(location, 'LA') OR contains(location, 'MN') OR contains(location, 'MSMO') OR contains(location, 'NE') OR contains(location, 'ND') OR contains(location, 'OK') OR contains(location, 'TX') OR contains(location, 'WI')) THEN 'CST' WHEN (contains(location, 'CT') OR contains(location, 'DE') OR contains(location, 'GA') OR contains(location, 'IN') OR contains(location, 'ME') OR contains(location, 'MD') OR contains(location, 'MA') OR contains(location, 'MI') OR contains(location, 'NH') OR contains(location, 'NJ') OR contains(location, 'NY') OR contains(location, 'NC') OR contains(location, 'OH') OR contains(location, 'PA') OR contains(location, 'RI') OR contains(location, 'SC') OR contains(location, 'TN') OR contains(location, 'VT') OR contains(location, 'VA') OR contains(location, 'DC') OR contains(location, 'WV')) THEN 'EST' WHEN (contains(location, 'AZ') OR contains(location, 'CO') OR contains(location, 'ID') OR contains(location, 'MT') OR contains(location, 'NM') OR contains(location, 'SD') OR contains(location, 'UT') OR contains(location, 'WY')) THEN 'MST' END AS timezone FROM us_users
),
question_mentions AS (
    SELECT h.id AS question_id, h.event_date, z.timezone, h.language
    FROM q_hits h JOIN user_zones z ON h.owner_user_id = z.id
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
    SELECT r.uniq_id, r.event_date, s.timezone,
           coalesce(list_contains(tokens, 'javascript') OR list_contains(tokens, 'node.js'), false) AS f_javascript,
           coalesce(list_contains(tokens, 'sql'), false) AS f_sql,
           coalesce(list_contains(tokens, 'java'), false) AS f_java,
           coalesce(list_contains(tokens, 'c#'), false) AS f_c_sharp,
           coalesce(list_contains(tokens, 'php'), false) AS f_php,
           coalesce(list_contains(tokens, 'python'), false) AS f_python,
           coalesce(list_contains(tokens, 'c++'), false) AS f_cpp,
           coalesce(list_contains(tokens, 'c'), false) AS f_c,
           coalesce(list_contains(tokens, 'ruby'), false) AS f_ruby,
           coalesce(list_contains(tokens, 'objective-c'), false) AS f_objective_c
    FROM job_rows r LEFT JOIN state_lookup s ON regexp_extract(r.location, '[^ ]*$') = s.state
    WHERE r.event_date IS NOT NULL
),
job_mentions AS (
    SELECT uniq_id, event_date, timezone, 'javascript' AS language FROM job_flags WHERE f_javascript
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'sql' AS language FROM job_flags WHERE f_sql
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'java' AS language FROM job_flags WHERE f_java
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'c#' AS language FROM job_flags WHERE f_c_sharp
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'php' AS language FROM job_flags WHERE f_php
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'python' AS language FROM job_flags WHERE f_python
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'c++' AS language FROM job_flags WHERE f_cpp
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'c' AS language FROM job_flags WHERE f_c
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'ruby' AS language FROM job_flags WHERE f_ruby
    UNION ALL
    SELECT uniq_id, event_date, timezone, 'objective-c' AS language FROM job_flags WHERE f_objective_c
),
all_mentions AS (
    SELECT 'commits' AS source, event_date, timezone, language FROM commit_mentions
    UNION ALL SELECT 'questions', event_date, timezone, language FROM question_mentions
    UNION ALL SELECT 'jobs', event_date, timezone, language FROM job_mentions
)
SELECT source, event_date, timezone, language FROM all_mentions
