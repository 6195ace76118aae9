-- Repositories, their families by shared commits, and how many commits they share.
WITH RECURSIVE held AS (
    SELECT DISTINCT "commit", repo
    FROM (SELECT "commit", unnest(repo_name) AS repo FROM commit_log)
    WHERE repo IS NOT NULL
),
holders AS (
    SELECT "commit", count(*) AS holders FROM held GROUP BY "commit"
),
related AS (
    SELECT DISTINCT a.repo, b.repo AS other
    FROM held a JOIN held b USING ("commit")
),
reached(repo, other) AS (
    SELECT repo, other FROM related
    UNION
    SELECT r.repo, n.other FROM reached r JOIN related n ON r.other = n.repo
),
families AS (
    SELECT repo, min(other) AS family, count(DISTINCT other) AS family_size FROM reached GROUP BY repo
)
SELECT repo, family, family_size, count(*) AS commits, count(*) FILTER (WHERE holders > 1) AS shared_commits
FROM held JOIN holders USING ("commit") JOIN families USING (repo)
GROUP BY repo, family, family_size
