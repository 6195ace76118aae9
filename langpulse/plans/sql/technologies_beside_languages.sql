-- Terms that questions and adverts name together with each tracked language.
WITH events AS (
    SELECT 'questions' AS source, id::VARCHAR AS id, list_distinct(list_filter(list_transform(string_split(lower(tags), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS terms
    FROM (SELECT DISTINCT id, tags FROM questions)
    UNION ALL
    SELECT 'jobs', uniq_id, list_distinct(list_filter(list_transform(string_split(lower(sector), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) FROM (SELECT DISTINCT uniq_id, sector FROM job_adverts)
),
terms AS (SELECT source, id, unnest(terms) AS term FROM events),
sizes AS (SELECT source, count(DISTINCT id) AS events FROM terms GROUP BY ALL),
counts AS (SELECT source, term, count(*) AS n FROM terms GROUP BY ALL),
pairs AS (
    SELECT a.source, a.term AS language, b.term, count(*) AS together
    FROM terms a JOIN terms b ON a.source = b.source AND a.id = b.id AND a.term <> b.term
    WHERE a.term IN ('javascript', 'sql', 'java', 'c#', 'php', 'python', 'c++', 'c', 'ruby', 'objective-c') GROUP BY ALL
)
SELECT p.source, p.language, p.term, p.together, p.together / l.n AS share,
       p.together / l.n / (t.n / s.events) AS lift
FROM pairs p JOIN counts l ON p.source = l.source AND p.language = l.term
JOIN counts t ON p.source = t.source AND p.term = t.term JOIN sizes s ON p.source = s.source
