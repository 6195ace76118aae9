-- Distinct tracked languages per repository.
WITH repo_names AS (
    SELECT repo, struct_extract(entry, 'name') AS name
    FROM (SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages)
),
tracked AS (
    SELECT DISTINCT repo, lower(name) AS language
    FROM repo_names
    WHERE lower(name) IN ('javascript', 'sql', 'java', 'c#', 'php', 'python', 'c++', 'c', 'ruby', 'objective-c')
)
SELECT repo, list_sort(list(language)) AS languages FROM tracked GROUP BY repo
