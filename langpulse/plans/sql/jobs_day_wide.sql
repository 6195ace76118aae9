-- Wide job day report, date last.
WITH job_rows AS (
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
)
SELECT CAST(count(*) FILTER (WHERE f_javascript) AS BIGINT) AS javascript,
       CAST(count(*) FILTER (WHERE f_sql) AS BIGINT) AS sql,
       CAST(count(*) FILTER (WHERE f_java) AS BIGINT) AS java,
       CAST(count(*) FILTER (WHERE f_c_sharp) AS BIGINT) AS c_sharp,
       CAST(count(*) FILTER (WHERE f_php) AS BIGINT) AS php,
       CAST(count(*) FILTER (WHERE f_python) AS BIGINT) AS python,
       CAST(count(*) FILTER (WHERE f_cpp) AS BIGINT) AS cpp,
       CAST(count(*) FILTER (WHERE f_c) AS BIGINT) AS c,
       CAST(count(*) FILTER (WHERE f_ruby) AS BIGINT) AS ruby,
       CAST(count(*) FILTER (WHERE f_objective_c) AS BIGINT) AS objective_c,
       event_date AS date
FROM job_flags GROUP BY event_date ORDER BY event_date
