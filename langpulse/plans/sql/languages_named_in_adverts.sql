-- Adverts that name each language anywhere, and those whose skills don't list it by itself.
WITH languages(language, pattern) AS (
    VALUES ('javascript', 'javascript'), ('sql', 'sql'), ('java', 'java'), ('c#', 'c#'), ('php', 'php'),
           ('python', 'python'), ('c++', 'c\+\+'), ('c', 'c'), ('ruby', 'ruby'), ('objective-c', 'objective-c')
), adverts AS (
    SELECT DISTINCT uniq_id, job_title, sector, job_description FROM job_adverts
), named AS (
    SELECT language,
           coalesce(regexp_matches(job_title, word), false) AS title,
           coalesce(regexp_matches(sector, word), false) AS skills,
           coalesce(regexp_matches(job_description, word), false) AS description,
           coalesce(list_contains(list_transform(string_split(lower(sector), ','),
                                                 lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), language),
                    false) AS listed
    FROM adverts, (SELECT language, '(?i)(^|[^\p{L}\p{Nd}-])' || pattern || '($|[^\p{L}\p{Nd}+#])' AS word
                   FROM languages)
)
SELECT l.language,
       count(*) FILTER (title) AS in_title,
       count(*) FILTER (skills) AS in_skills,
       count(*) FILTER (description) AS in_description,
       count(*) FILTER (title OR skills OR description) AS anywhere,
       count(*) FILTER ((title OR skills OR description) AND NOT listed) AS missed
FROM languages l LEFT JOIN named USING (language)
GROUP BY l.language
