-- Tracked-language flags of each distinct advert.
WITH job_rows AS (
    SELECT uniq_id, date_added, location,
           CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_added, '%m/%d/%Y') AS DATE) END AS event_date,
           list_transform(string_split(lower(sector), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tokens
    FROM job_adverts
)
SELECT DISTINCT uniq_id,
       coalesce(list_contains(tokens, 'javascript') OR list_contains(tokens, 'node.js'), false) AS javascript,
       coalesce(list_contains(tokens, 'sql'), false) AS sql,
       coalesce(list_contains(tokens, 'java'), false) AS java,
       coalesce(list_contains(tokens, 'c#'), false) AS c_sharp,
       coalesce(list_contains(tokens, 'php'), false) AS php,
       coalesce(list_contains(tokens, 'python'), false) AS python,
       coalesce(list_contains(tokens, 'c++'), false) AS cpp,
       coalesce(list_contains(tokens, 'c'), false) AS c,
       coalesce(list_contains(tokens, 'ruby'), false) AS ruby,
       coalesce(list_contains(tokens, 'objective-c'), false) AS objective_c
FROM job_rows
