-- Questions of US members per day and language, by whole tags.
WITH us_users AS (
    SELECT id, location FROM qa_users
    WHERE location IS NOT NULL AND (contains(location, 'washington') OR contains(location, 'regon') OR contains(location, 'california') OR contains(location, 'nevada') OR contains(location, 'montana') OR contains(location, 'Idaho') OR contains(location, 'utah') OR contains(location, 'Arizona') OR contains(location, 'new mexico') OR contains(location, 'colorado') OR contains(location, 'wyoming') OR contains(location, 'dakota') OR contains(location, 'nebraska') OR contains(location, 'kansas') OR contains(location, 'oklahoma') OR contains(location, 'texas') OR contains(location, 'minnesota') OR contains(location, 'iowa') OR contains(location, 'missouri') OR contains(location, 'arkansas') OR contains(location, 'louisiana') OR contains(location, 'wisconsin') OR contains(location, 'illinois') OR contains(location, 'tennessee') OR contains(location, 'alabama') OR contains(location, 'mississippi') OR contains(location, 'Michigan') OR contains(location, 'Indiana') OR contains(location, 'virginia') OR contains(location, 'Ohio') OR contains(location, 'Pennsylvania') OR contains(location, 'New York') OR contains(location, 'Vermont') OR contains(location, 'Maine') OR contains(location, 'New Hampshire') OR contains(location, 'Massachusetts') OR contains(location, 'Rhode Island') OR contains(location, 'Connecticut') OR contains(location, 'New Jersey') OR contains(location, 'Delaware') OR contains(location, 'Maryland') OR contains(location, 'District of Columbia') OR contains(location, 'georgia') OR contains(location, 'florida') OR contains(location, 'carolina') OR contains(location, 'Kentucky') OR contains(location, 'hawaii') OR contains(location, 'alaska') OR contains(location, 'AL') OR contains(location, 'AK') OR contains(location, 'AZ') OR contains(location, 'AR') OR contains(location, 'CA') OR contains(location, 'CO') OR contains(location, 'CT') OR contains(location, 'DE') OR contains(location, 'FL') OR contains(location, 'GA') OR contains(location, 'HI') OR contains(location, 'ID') OR contains(location, 'IL') OR contains(location, 'IN') OR contains(location, 'IA') OR contains(location, 'KS') OR contains(location, 'KY') OR contains(location, 'LA') OR contains(location, 'ME') OR contains(location, 'MD') OR contains(location, 'MA') OR contains(location, 'MI') OR contains(location, 'MN') OR contains(location, 'MS') OR contains(location, 'MO') OR contains(location, 'MTNE') OR contains(location, 'NV') OR contains(location, 'NH') OR contains(location, 'NJ') OR contains(location, 'NM') OR contains(location, 'NY') OR contains(location, 'NC') OR contains(location, 'ND') OR contains(location, 'OH') OR contains(location, 'OK') OR contains(location, 'OR') OR contains(location, 'PA') OR contains(location, 'RI') OR contains(location, 'SC') OR contains(location, 'SD') OR contains(location, 'TN') OR contains(location, 'TX') OR contains(location, 'UT') OR contains(location, 'VT') OR contains(location, 'VA') OR contains(location, 'WA') OR contains(location, 'WV') OR contains(location, 'WI') OR contains(location, 'WY'))
),
tags AS (
    SELECT q.rid, q.event_date, unnest(q.terms) AS tag
    FROM (SELECT row_number() OVER () AS rid, owner_user_id, CAST(creation_date AS DATE) AS event_date,
                 list_distinct(list_filter(list_transform(string_split(lower(tags), '|'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS terms
          FROM questions WHERE creation_date >= TIMESTAMP '2016-01-01' AND creation_date < TIMESTAMP '2017-01-01') q
    JOIN us_users u ON q.owner_user_id = u.id
),
hits AS (
    SELECT DISTINCT rid, event_date, CASE tag WHEN 'node.js' THEN 'javascript' ELSE tag END AS language FROM tags
)
SELECT event_date, language, count(*) AS n FROM hits WHERE language IN ('javascript', 'sql', 'java', 'c#', 'php', 'python', 'c++', 'c', 'ruby', 'objective-c') GROUP BY ALL
