-- Events of each source that pass the study's rules one after another.
WITH us_users AS (
    SELECT id, location FROM qa_users
    WHERE location IS NOT NULL AND (contains(location, 'washington') OR contains(location, 'regon') OR contains(location, 'california') OR contains(location, 'nevada') OR contains(location, 'montana') OR contains(location, 'Idaho') OR contains(location, 'utah') OR contains(location, 'Arizona') OR contains(location, 'new mexico') OR contains(location, 'colorado') OR contains(location, 'wyoming') OR contains(location, 'dakota') OR contains(location, 'nebraska') OR contains(location, 'kansas') OR contains(location, 'oklahoma') OR contains(location, 'texas') OR contains(location, 'minnesota') OR contains(location, 'iowa') OR contains(location, 'missouri') OR contains(location, 'arkansas') OR contains(location, 'louisiana') OR contains(location, 'wisconsin') OR contains(location, 'illinois') OR contains(location, 'tennessee') OR contains(location, 'alabama') OR contains(location, 'mississippi') OR contains(location, 'Michigan') OR contains(location, 'Indiana') OR contains(location, 'virginia') OR contains(location, 'Ohio') OR contains(location, 'Pennsylvania') OR contains(location, 'New York') OR contains(location, 'Vermont') OR contains(location, 'Maine') OR contains(location, 'New Hampshire') OR contains(location, 'Massachusetts') OR contains(location, 'Rhode Island') OR contains(location, 'Connecticut') OR contains(location, 'New Jersey') OR contains(location, 'Delaware') OR contains(location, 'Maryland') OR contains(location, 'District of Columbia') OR contains(location, 'georgia') OR contains(location, 'florida') OR contains(location, 'carolina') OR contains(location, 'Kentucky') OR contains(location, 'hawaii') OR contains(location, 'alaska') OR contains(location, 'AL') OR contains(location, 'AK') OR contains(location, 'AZ') OR contains(location, 'AR') OR contains(location, 'CA') OR contains(location, 'CO') OR contains(location, 'CT') OR contains(location, 'DE') OR contains(location, 'FL') OR contains(location, 'GA') OR contains(location, 'HI') OR contains(location, 'ID') OR contains(location, 'IL') OR contains(location, 'IN') OR contains(location, 'IA') OR contains(location, 'KS') OR contains(location, 'KY') OR contains(location, 'LA') OR contains(location, 'ME') OR contains(location, 'MD') OR contains(location, 'MA') OR contains(location, 'MI') OR contains(location, 'MN') OR contains(location, 'MS') OR contains(location, 'MO') OR contains(location, 'MTNE') OR contains(location, 'NV') OR contains(location, 'NH') OR contains(location, 'NJ') OR contains(location, 'NM') OR contains(location, 'NY') OR contains(location, 'NC') OR contains(location, 'ND') OR contains(location, 'OH') OR contains(location, 'OK') OR contains(location, 'OR') OR contains(location, 'PA') OR contains(location, 'RI') OR contains(location, 'SC') OR contains(location, 'SD') OR contains(location, 'TN') OR contains(location, 'TX') OR contains(location, 'UT') OR contains(location, 'VT') OR contains(location, 'VA') OR contains(location, 'WA') OR contains(location, 'WV') OR contains(location, 'WI') OR contains(location, 'WY'))
),
user_zones AS (
    SELECT id, CASE WHEN (contains(location, 'washington') OR contains(location, 'regon') OR contains(location, 'california') OR contains(location, 'nevada')) THEN 'PST' WHEN (contains(location, 'montana') OR contains(location, 'idaho') OR contains(location, 'utah') OR contains(location, 'arizona') OR contains(location, 'new mexico') OR contains(location, 'colorado') OR contains(location, 'wyoming')) THEN 'MST' WHEN (contains(location, 'dakota') OR contains(location, 'nebraska') OR contains(location, 'kansas') OR contains(location, 'oklahoma') OR contains(location, 'texas') OR contains(location, 'minnesota') OR contains(location, 'iowa') OR contains(location, 'missouri') OR contains(location, 'arkansas') OR contains(location, 'louisiana') OR contains(location, 'wisconsin') OR contains(location, 'illinois') OR contains(location, 'tennessee') OR contains(location, 'alabama') OR contains(location, 'mississippi')) THEN 'CST' WHEN (contains(location, 'michigan') OR contains(location, 'indiana') OR contains(location, 'virginia') OR contains(location, 'ohio') OR contains(location, 'pennsylvania') OR contains(location, 'new york') OR contains(location, 'vermont') OR contains(location, 'maine') OR contains(location, 'new hampshire') OR contains(location, 'massachusetts') OR contains(location, 'rhode island') OR contains(location, 'connecticut') OR contains(location, 'new jersey') OR contains(location, 'delaware') OR contains(location, 'maryland') OR contains(location, 'district of columbia') OR contains(location, 'georgia') OR contains(location, 'florida') OR contains(location, 'carolina') OR contains(location, 'kentucky')) THEN 'EST' WHEN (contains(location, 'CA') OR contains(location, 'NV') OR contains(location, 'OR') OR contains(location, 'WA')) THEN 'PST' WHEN (contains(location, 'AR') OR contains(location, 'AL') OR contains(location, 'FL') OR contains(location, 'IL') OR contains(location, 'IA') OR contains(location, 'KS') OR contains(location, 'KY') OR contains(location, 'LA') OR contains(location, 'MN') OR contains(location, 'MSMO') OR contains(location, 'NE') OR contains(location, 'ND') OR contains(location, 'OK') OR contains(location, 'TX') OR contains(location, 'WI')) THEN 'CST' WHEN (contains(location, 'CT') OR contains(location, 'DE') OR contains(location, 'GA') OR contains(location, 'IN') OR contains(location, 'ME') OR contains(location, 'MD') OR contains(location, 'MA') OR contains(location, 'MI') OR contains(location, 'NH') OR contains(location, 'NJ') OR contains(location, 'NY') OR contains(location, 'NC') OR contains(location, 'OH') OR contains(location, 'PA') OR contains(location, 'RI') OR contains(location, 'SC') OR contains(location, 'TN') OR contains(location, 'VT') OR contains(location, 'VA') OR contains(location, 'DC') OR contains(location, 'WV')) THEN 'EST' WHEN (contains(location, 'AZ') OR contains(location, 'CO') OR contains(location, 'ID') OR contains(location, 'MT') OR contains(location, 'NM') OR contains(location, 'SD') OR contains(location, 'UT') OR contains(location, 'WY')) THEN 'MST' END AS timezone FROM us_users
),
state_lookup AS (
    SELECT * FROM (
        SELECT substr(value, 1, 2) AS state,
               CASE regexp_replace(split_part(substr(value, 3), ',', 1), '^\s+|\s+$', '', 'g') WHEN 'Pacific Time Zone' THEN 'PST' WHEN 'Mountain Time Zone' THEN 'MST' WHEN 'Central Time Zone' THEN 'CST' WHEN 'Eastern Time Zone' THEN 'EST' END AS timezone
        FROM state_zones)
    WHERE timezone IS NOT NULL
),
job_rows AS (
    SELECT uniq_id, date_added, location,
           CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_added, '%m/%d/%Y') AS DATE) END AS event_date,
           list_transform(string_split(lower(sector), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tokens
    FROM job_adverts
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
),
commit_events AS (
    SELECT unnest(repo_name) AS repo, struct_extract(author, 'date') AS authored, struct_extract(author, 'tz_offset') AS tz_offset
    FROM commit_log
),
commit_steps AS (
    SELECT coalesce(authored >= TIMESTAMP '2016-01-01' AND authored < TIMESTAMP '2017-01-01', false) AS period,
           coalesce(tz_offset IN (-480, -420, -360, -300), false) AS place,
           coalesce(repo IN (SELECT repo_name FROM repo_languages), false) AS listing,
           coalesce(repo IN (SELECT repo_name FROM (SELECT repo_name, unnest(language) AS entry FROM repo_languages)
                             WHERE lower(struct_extract(entry, 'name')) IN ('javascript', 'sql', 'java', 'c#', 'php', 'python', 'c++', 'c', 'ruby', 'objective-c')), false) AS language
    FROM commit_events
),
question_steps AS (
    SELECT creation_date >= TIMESTAMP '2016-01-01' AND creation_date < TIMESTAMP '2017-01-01' AS period,
           coalesce(owner_user_id IN (SELECT id FROM us_users), false) AS place,
           coalesce(owner_user_id IN (SELECT id FROM user_zones WHERE timezone IS NOT NULL), false) AS zone,
           coalesce(len(list_filter(string_split(lower(tags), '|'), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g') = 'c'
               OR contains(t, 'javascript') OR contains(t, 'sql') OR contains(t, 'java') OR contains(t, 'c#') OR contains(t, 'php')
               OR contains(t, 'python') OR contains(t, 'c++') OR contains(t, 'js') OR contains(t, 'ruby') OR contains(t, 'objective-c'))) > 0, false) AS language
    FROM questions
),
steps AS (
    SELECT 'commits' AS source, 1 AS step, 'all' AS rule, count(*) AS events FROM commit_steps
    UNION ALL SELECT 'commits', 2, 'period', count(*) FROM commit_steps WHERE period
    UNION ALL SELECT 'commits', 3, 'place', count(*) FROM commit_steps WHERE period AND place
    UNION ALL SELECT 'commits', 4, 'listing', count(*) FROM commit_steps WHERE period AND place AND listing
    UNION ALL SELECT 'commits', 5, 'language', count(*) FROM commit_steps WHERE period AND place AND listing AND language
    UNION ALL SELECT 'questions', 1, 'all', count(*) FROM question_steps
    UNION ALL SELECT 'questions', 2, 'period', count(*) FROM question_steps WHERE period
    UNION ALL SELECT 'questions', 3, 'place', count(*) FROM question_steps WHERE period AND place
    UNION ALL SELECT 'questions', 4, 'language', count(*) FROM question_steps WHERE period AND place AND language
    UNION ALL SELECT 'questions', 5, 'zone', count(*) FROM question_steps WHERE period AND place AND language AND zone
    UNION ALL SELECT 'jobs', 1, 'all', count(*) FROM job_flags
    UNION ALL SELECT 'jobs', 2, 'date', count(*) FROM job_flags WHERE event_date IS NOT NULL
    UNION ALL SELECT 'jobs', 3, 'language', count(*) FROM job_flags WHERE event_date IS NOT NULL AND (f_javascript OR f_sql OR f_java OR f_c_sharp OR f_php OR f_python OR f_cpp OR f_c OR f_ruby OR f_objective_c)
    UNION ALL SELECT 'jobs', 4, 'zone', count(*) FROM job_flags WHERE event_date IS NOT NULL AND (f_javascript OR f_sql OR f_java OR f_c_sharp OR f_php OR f_python OR f_cpp OR f_c OR f_ruby OR f_objective_c) AND timezone IS NOT NULL
)
SELECT source, step, rule, events, events / nullif(first_value(events) OVER (PARTITION BY source ORDER BY step), 0) AS share
FROM steps
