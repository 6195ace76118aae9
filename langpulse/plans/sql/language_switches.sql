-- Authors by main language in the first and second half of 2016.
WITH entries AS (
    SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages
),
sizes AS (
    SELECT repo, regexp_replace(lower(struct_extract(entry, 'name')), '^\s+|\s+$', '', 'g') AS language,
           sum(struct_extract(entry, 'bytes')) AS bytes
    FROM entries
    WHERE struct_extract(entry, 'bytes') > 0
    GROUP BY 1, 2
),
main_languages AS (
    SELECT repo, language FROM sizes WHERE language <> ''
    QUALIFY row_number() OVER (PARTITION BY repo ORDER BY bytes DESC, language) = 1
),
commits AS (
    SELECT "commit", regexp_replace(lower(struct_extract(author, 'email')), '^\s+|\s+$', '', 'g') AS author,
           month(struct_extract(author, 'date')) > 6 AS later, unnest(repo_name) AS repo
    FROM commit_log
    WHERE struct_extract(author, 'date') >= TIMESTAMP '2016-01-01' AND struct_extract(author, 'date') < TIMESTAMP '2017-01-01'
),
chosen AS (
    SELECT author, later, language
    FROM commits JOIN main_languages USING (repo)
    WHERE author <> ''
    GROUP BY author, later, language
    QUALIFY row_number() OVER (PARTITION BY author, later ORDER BY count(DISTINCT "commit") DESC, language) = 1
),
moves AS (
    SELECT author, coalesce(max(language) FILTER (WHERE NOT later), '(none)') AS from_language,
           coalesce(max(language) FILTER (WHERE later), '(none)') AS to_language
    FROM chosen GROUP BY author
)
SELECT from_language, to_language, count(*) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY from_language) AS share
FROM moves GROUP BY from_language, to_language
