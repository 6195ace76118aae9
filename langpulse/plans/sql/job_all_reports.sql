-- All five job reports.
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
)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS bucket, language, CAST(count(*) AS BIGINT) AS n FROM job_mentions GROUP BY language
UNION ALL SELECT 'day', strftime(event_date, '%Y-%m-%d'), language, CAST(count(*) AS BIGINT) AS n FROM job_mentions GROUP BY 2, 3
UNION ALL SELECT 'month', CAST(month(event_date) AS VARCHAR), language, CAST(count(*) AS BIGINT) AS n FROM job_mentions GROUP BY 2, 3
UNION ALL SELECT 'weekday', CAST(isodow(event_date) - 1 AS VARCHAR), language, CAST(count(*) AS BIGINT) AS n FROM job_mentions GROUP BY 2, 3
UNION ALL SELECT 'timezone', timezone, language, CAST(count(*) AS BIGINT) AS n FROM job_mentions WHERE timezone IS NOT NULL GROUP BY 2, 3
