-- Questions and adverts per state and language, by whole names.
WITH states(code, name) AS (VALUES ('AL', 'Alabama'), ('AK', 'Alaska'), ('AZ', 'Arizona'), ('AR', 'Arkansas'), ('CA', 'California'), ('CO', 'Colorado'), ('CT', 'Connecticut'), ('DE', 'Delaware'), ('DC', 'District of Columbia'), ('FL', 'Florida'), ('GA', 'Georgia'), ('HI', 'Hawaii'), ('ID', 'Idaho'), ('IL', 'Illinois'), ('IN', 'Indiana'), ('IA', 'Iowa'), ('KS', 'Kansas'), ('KY', 'Kentucky'), ('LA', 'Louisiana'), ('ME', 'Maine'), ('MD', 'Maryland'), ('MA', 'Massachusetts'), ('MI', 'Michigan'), ('MN', 'Minnesota'), ('MS', 'Mississippi'), ('MO', 'Missouri'), ('MT', 'Montana'), ('NE', 'Nebraska'), ('NV', 'Nevada'), ('NH', 'New Hampshire'), ('NJ', 'New Jersey'), ('NM', 'New Mexico'), ('NY', 'New York'), ('NC', 'North Carolina'), ('ND', 'North Dakota'), ('OH', 'Ohio'), ('OK', 'Oklahoma'), ('OR', 'Oregon'), ('PA', 'Pennsylvania'), ('RI', 'Rhode Island'), ('SC', 'South Carolina'), ('SD', 'South Dakota'), ('TN', 'Tennessee'), ('TX', 'Texas'), ('UT', 'Utah'), ('VT', 'Vermont'), ('VA', 'Virginia'), ('WA', 'Washington'), ('WV', 'West Virginia'), ('WI', 'Wisconsin'), ('WY', 'Wyoming')),
languages(language) AS (VALUES ('javascript'), ('sql'), ('java'), ('c#'), ('php'), ('python'), ('c++'), ('c'), ('ruby'), ('objective-c')),
asked AS (
    SELECT upper(trim(regexp_extract(regexp_replace(regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), ', USA$', ''), ' [0-9]{5}$', ''), '[^,]*$'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS place, list_transform(string_split(lower(tags), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS terms
    FROM questions JOIN qa_users u ON owner_user_id = u.id
    WHERE questions.creation_date >= TIMESTAMP '2016-01-01' AND questions.creation_date < TIMESTAMP '2017-01-01'
),
hired AS (
    SELECT upper(trim(regexp_extract(regexp_replace(regexp_replace(regexp_replace(location, '^\s+|\s+$', '', 'g'), ', USA$', ''), ' [0-9]{5}$', ''), '[^,]*$'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS place, list_transform(string_split(lower(sector), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS terms
    FROM job_adverts
    WHERE regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(date_added, '%m/%d/%Y') IS NOT NULL
),
events AS (SELECT place, terms, 1 AS question, 0 AS job FROM asked UNION ALL SELECT place, terms, 0, 1 FROM hired)
SELECT code AS state, language, CAST(sum(question) AS BIGINT) AS questions, CAST(sum(job) AS BIGINT) AS jobs
FROM events JOIN states ON place = code OR place = upper(name)
JOIN languages ON list_contains(terms, language) OR (language = 'javascript' AND list_contains(terms, 'node.js'))
GROUP BY code, language
