-- Sorted multiset of tag hits per distinct question.
WITH keywords(keyword, language) AS (VALUES ('javascript', 'javascript'), ('sql', 'sql'), ('java', 'java'), ('c#', 'c#'), ('php', 'php'), ('python', 'python'), ('c++', 'c++'), ('js', 'javascript'), ('ruby', 'ruby'), ('objective-c', 'objective-c'))
SELECT id, list_sort(list(language)) AS hits FROM (
    SELECT t.id, k.language FROM (SELECT id, lower(unnest(string_split(tags, '|'))) AS tag FROM (SELECT DISTINCT id, tags FROM questions)) t
    JOIN keywords k ON contains(t.tag, k.keyword)
    UNION ALL
    SELECT t.id, 'c' FROM (SELECT id, lower(unnest(string_split(tags, '|'))) AS tag FROM (SELECT DISTINCT id, tags FROM questions)) t, range(10)
    WHERE regexp_replace(t.tag, '^\s+|\s+$', '', 'g') = 'c'
) GROUP BY id
