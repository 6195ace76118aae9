-- Repositories ranked by commit rows on 2016-01-03.
SELECT repo, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(repo_name) AS repo FROM commit_log WHERE struct_extract(author, 'date') >= TIMESTAMP '2016-01-03' AND struct_extract(author, 'date') < TIMESTAMP '2016-01-04')
GROUP BY repo ORDER BY cnt DESC, repo
