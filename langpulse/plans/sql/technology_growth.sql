-- Each term's share of a source's events in the first and second half of 2016.
WITH commits AS (
    SELECT row_number() OVER () AS id, day, repo
    FROM (SELECT struct_extract(author, 'date') AS day, unnest(repo_name) AS repo FROM commit_log)
    WHERE year(day) = 2016
),
names AS (
    SELECT repo, regexp_replace(lower(struct_extract(entry, 'name')), '^\s+|\s+$', '', 'g') AS term
    FROM (SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages)
),
adverts AS (
    SELECT row_number() OVER () AS id, sector,
           CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(date_added, '%m/%d/%Y') END AS day
    FROM job_adverts
),
terms AS (
    SELECT DISTINCT 'commits' AS source, id, month(day) <= 6 AS early, term FROM commits JOIN names USING (repo)
    UNION ALL
    SELECT DISTINCT 'questions', id, month(day) <= 6, unnest(list_transform(string_split(lower(tags), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')))
    FROM (SELECT row_number() OVER () AS id, creation_date AS day, tags FROM questions) WHERE year(day) = 2016
    UNION ALL
    SELECT DISTINCT 'jobs', id, month(day) <= 6, unnest(list_transform(string_split(lower(sector), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) FROM adverts WHERE year(day) = 2016
),
present AS (SELECT * FROM terms WHERE term <> ''),
sizes AS (
    SELECT source, count(DISTINCT id) FILTER (early) AS first_all, count(DISTINCT id) FILTER (NOT early) AS second_all
    FROM present GROUP BY ALL
),
counts AS (
    SELECT source, term, count(*) FILTER (early) AS first_n, count(*) FILTER (NOT early) AS second_n
    FROM present GROUP BY ALL
),
shares AS (
    SELECT source, term, first_n, second_n, coalesce(first_n / nullif(first_all, 0), 0) AS first_share,
           coalesce(second_n / nullif(second_all, 0), 0) AS second_share
    FROM counts JOIN sizes USING (source)
)
SELECT *, second_share / nullif(first_share, 0) AS growth FROM shares
