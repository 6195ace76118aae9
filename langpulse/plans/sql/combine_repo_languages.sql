-- Sorted comma-joined language names per repository, repeats kept.
WITH repo_names AS (
    SELECT repo, struct_extract(entry, 'name') AS name
    FROM (SELECT repo_name AS repo, unnest(language) AS entry FROM repo_languages)
)
SELECT repo, array_to_string(list_sort(list(name)), ',') AS languages FROM repo_names WHERE name IS NOT NULL GROUP BY repo
