-- Question zone report with whole-tag matching and state-code zones.
WITH state_lookup AS (
    SELECT * FROM (
        SELECT substr(value, 1, 2) AS state,
               CASE regexp_replace(split_part(substr(value, 3), ',', 1), '^\s+|\s+$', '', 'g') WHEN 'Pacific Time Zone' THEN 'PST' WHEN 'Mountain Time Zone' THEN 'MST' WHEN 'Central Time Zone' THEN 'CST' WHEN 'Eastern Time Zone' THEN 'EST' END AS timezone
        FROM state_zones)
    WHERE timezone IS NOT NULL
)
, qf AS (
    SELECT owner_user_id,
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
    FROM (SELECT owner_user_id, list_transform(string_split(lower(tags), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tokens
          FROM questions WHERE creation_date >= TIMESTAMP '2016-01-01' AND creation_date < TIMESTAMP '2017-01-01')
), zoned AS (
    SELECT u.id, s.timezone FROM qa_users u JOIN state_lookup s ON regexp_extract(u.location, '[^ ]*$') = s.state
), m AS (
    SELECT z.timezone, 'javascript' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_javascript
    UNION ALL
    SELECT z.timezone, 'sql' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_sql
    UNION ALL
    SELECT z.timezone, 'java' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_java
    UNION ALL
    SELECT z.timezone, 'c#' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_c_sharp
    UNION ALL
    SELECT z.timezone, 'php' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_php
    UNION ALL
    SELECT z.timezone, 'python' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_python
    UNION ALL
    SELECT z.timezone, 'c++' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_cpp
    UNION ALL
    SELECT z.timezone, 'c' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_c
    UNION ALL
    SELECT z.timezone, 'ruby' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_ruby
    UNION ALL
    SELECT z.timezone, 'objective-c' AS language FROM qf JOIN zoned z ON qf.owner_user_id = z.id WHERE f_objective_c
)
SELECT timezone, language, CAST(count(*) AS BIGINT) AS n FROM m GROUP BY 1, 2
