-- One (repository, language name) pair per listed element.
WITH repo_names AS (
    SELECT repo, struct_extract(entry, 'name') AS name
    FROM (SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages)
)
SELECT repo, name AS language FROM repo_names
