-- Wide question month report with a total row.
WITH q_rows AS (
    SELECT row_number() OVER () AS rid, id, CAST(creation_date AS DATE) AS event_date,
           owner_user_id, tags
    FROM questions
    WHERE creation_date >= TIMESTAMP '2016-01-01' AND creation_date < TIMESTAMP '2017-01-01'
),
q_tags AS (
    SELECT rid, id, event_date, owner_user_id, lower(unnest(string_split(tags, '|'))) AS tag
    FROM q_rows
),
keywords(keyword, language) AS (VALUES ('javascript', 'javascript'), ('sql', 'sql'), ('java', 'java'), ('c#', 'c#'), ('php', 'php'), ('python', 'python'), ('c++', 'c++'), ('js', 'javascript'), ('ruby', 'ruby'), ('objective-c', 'objective-c')),
q_hits AS (
    SELECT t.rid, t.id, t.event_date, t.owner_user_id, k.language
    FROM q_tags t JOIN keywords k ON contains(t.tag, k.keyword)
    UNION ALL
    SELECT t.rid, t.id, t.event_date, t.owner_user_id, 'c' AS language
    FROM q_tags t, range(10)
    WHERE regexp_replace(t.tag, '^\s+|\s+$', '', 'g') = 'c'
),
us_users AS (
    SELECT id, location FROM qa_users
    WHERE location IS NOT NULL AND (contains(location, 'washington') OR contains(location, 'regon') OR contains(location, 'california') OR contains(location, 'nevada') OR contains(location, 'montana') OR contains(location, 'Idaho') OR contains(location, 'utah') OR contains(location, 'Arizona') OR contains(location, 'new mexico') OR contains(location, 'colorado') OR contains(location, 'wyoming') OR contains(location, 'dakota') OR contains(location, 'nebraska') OR contains(location, 'kansas') OR contains(location, 'oklahoma') OR contains(location, 'texas') OR contains(location, 'minnesota') OR contains(location, 'iowa') OR contains(location, 'missouri') OR contains(location, 'arkansas') OR contains(location, 'louisiana') OR contains(location, 'wisconsin') OR contains(location, 'illinois') OR contains(location, 'tennessee') OR contains(location, 'alabama') OR contains(location, 'mississippi') OR contains(location, 'Michigan') OR contains(location, 'Indiana') OR contains(location, 'virginia') OR contains(location, 'Ohio') OR contains(location, 'Pennsylvania') OR contains(location, 'New York') OR contains(location, 'Vermont') OR contains(location, 'Maine') OR contains(location, 'New Hampshire') OR contains(location, 'Massachusetts') OR contains(location, 'Rhode Island') OR contains(location, 'Connecticut') OR contains(location, 'New Jersey') OR contains(location, 'Delaware') OR contains(location, 'Maryland') OR contains(location, 'District of Columbia') OR contains(location, 'georgia') OR contains(location, 'florida') OR contains(location, 'carolina') OR contains(location, 'Kentucky') OR contains(location, 'hawaii') OR contains(location, 'alaska') OR contains(location, 'AL') OR contains(location, 'AK') OR contains(location, 'AZ') OR contains(location, 'AR') OR contains(location, 'CA') OR contains(location, 'CO') OR contains(location, 'CT') OR contains(location, 'DE') OR contains(location, 'FL') OR contains(location, 'GA') OR contains(location, 'HI') OR contains(location, 'ID') OR contains(location, 'IL') OR contains(location, 'IN') OR contains(location, 'IA') OR contains(location, 'KS') OR contains(location, 'KY') OR contains(location, 'LA') OR contains(location, 'ME') OR contains(location, 'MD') OR contains(location, 'MA') OR contains(location, 'MI') OR contains(location, 'MN') OR contains(location, 'MS') OR contains(location, 'MO') OR contains(location, 'MTNE') OR contains(location, 'NV') OR contains(location, 'NH') OR contains(location, 'NJ') OR contains(location, 'NM') OR contains(location, 'NY') OR contains(location, 'NC') OR contains(location, 'ND') OR contains(location, 'OH') OR contains(location, 'OK') OR contains(location, 'OR') OR contains(location, 'PA') OR contains(location, 'RI') OR contains(location, 'SC') OR contains(location, 'SD') OR contains(location, 'TN') OR contains(location, 'TX') OR contains(location, 'UT') OR contains(location, 'VT') OR contains(location, 'VA') OR contains(location, 'WA') OR contains(location, 'WV') OR contains(location, 'WI') OR contains(location, 'WY'))
),
user_zones AS (
    SELECT id, CASE WHEN (contains(location, 'washington') OR contains(location, 'regon') OR contains(location, 'california') OR contains(location, 'nevada')) THEN 'PST' WHEN (contains(location, 'montana') OR contains(location, 'idaho') OR contains(location, 'utah') OR contains(location, 'arizona') OR contains(location, 'new mexico') OR contains(location, 'colorado') OR contains(location, 'wyoming')) THEN 'MST' WHEN (contains(location, 'dakota') OR contains(location, 'nebraska') OR contains(location, 'kansas') OR contains(location, 'oklahoma') OR contains(location, 'texas') OR contains(location, 'minnesota') OR contains(location, 'iowa') OR contains(location, 'missouri') OR contains(location, 'arkansas') OR contains(location, 'louisiana') OR contains(location, 'wisconsin') OR contains(location, 'illinois') OR contains(location, 'tennessee') OR contains(location, 'alabama') OR contains(location, 'mississippi')) THEN 'CST' WHEN (contains(location, 'michigan') OR contains(location, 'indiana') OR contains(location, 'virginia') OR contains(location, 'ohio') OR contains(location, 'pennsylvania') OR contains(location, 'new york') OR contains(location, 'vermont') OR contains(location, 'maine') OR contains(location, 'new hampshire') OR contains(location, 'massachusetts') OR contains(location, 'rhode island') OR contains(location, 'connecticut') OR contains(location, 'new jersey') OR contains(location, 'delaware') OR contains(location, 'maryland') OR contains(location, 'district of columbia') OR contains(location, 'georgia') OR contains(location, 'florida') OR contains(location, 'carolina') OR contains(location, 'kentucky')) THEN 'EST' WHEN (contains(location, 'CA') OR contains(location, 'NV') OR contains(location, 'OR') OR contains(location, 'WA')) THEN 'PST' WHEN (contains(location, 'AR') OR contains(location, 'AL') OR contains(location, 'FL') OR contains(location, 'IL') OR contains(location, 'IA') OR contains(location, 'KS') OR contains(location, 'KY') OR contains(location, 'LA') OR contains(location, 'MN') OR contains(location, 'MSMO') OR contains(location, 'NE') OR contains(location, 'ND') OR contains(location, 'OK') OR contains(location, 'TX') OR contains(location, 'WI')) THEN 'CST' WHEN (contains(location, 'CT') OR contains(location, 'DE') OR contains(location, 'GA') OR contains(location, 'IN') OR contains(location, 'ME') OR contains(location, 'MD') OR contains(location, 'MA') OR contains(location, 'MI') OR contains(location, 'NH') OR contains(location, 'NJ') OR contains(location, 'NY') OR contains(location, 'NC') OR contains(location, 'OH') OR contains(location, 'PA') OR contains(location, 'RI') OR contains(location, 'SC') OR contains(location, 'TN') OR contains(location, 'VT') OR contains(location, 'VA') OR contains(location, 'DC') OR contains(location, 'WV')) THEN 'EST' WHEN (contains(location, 'AZ') OR contains(location, 'CO') OR contains(location, 'ID') OR contains(location, 'MT') OR contains(location, 'NM') OR contains(location, 'SD') OR contains(location, 'UT') OR contains(location, 'WY')) THEN 'MST' END AS timezone FROM us_users
),
question_mentions AS (
    SELECT h.id AS question_id, h.event_date, z.timezone, h.language
    FROM q_hits h JOIN user_zones z ON h.owner_user_id = z.id
)
SELECT * FROM (
SELECT CAST(a.month AS INTEGER) AS month,
       CAST(sum(CASE WHEN m.language = 'javascript' THEN m.n END) AS BIGINT) AS javascript,
       CAST(sum(CASE WHEN m.language = 'sql' THEN m.n END) AS BIGINT) AS sql,
       CAST(sum(CASE WHEN m.language = 'java' THEN m.n END) AS BIGINT) AS java,
       CAST(sum(CASE WHEN m.language = 'c#' THEN m.n END) AS BIGINT) AS c_sharp,
       CAST(sum(CASE WHEN m.language = 'php' THEN m.n END) AS BIGINT) AS php,
       CAST(sum(CASE WHEN m.language = 'python' THEN m.n END) AS BIGINT) AS python,
       CAST(sum(CASE WHEN m.language = 'c++' THEN m.n END) AS BIGINT) AS cpp,
       CAST(sum(CASE WHEN m.language = 'ruby' THEN m.n END) AS BIGINT) AS ruby,
       CAST(sum(CASE WHEN m.language = 'c' THEN m.n END) AS BIGINT) AS c,
       CAST(sum(CASE WHEN m.language = 'objective-c' THEN m.n END) AS BIGINT) AS objective_c
FROM range(1, 13) a(month)
LEFT JOIN (SELECT month(event_date) AS month, language, count(*) AS n FROM question_mentions GROUP BY 1, 2) m ON m.month = a.month
GROUP BY 1
UNION ALL
SELECT CAST(NULL AS INTEGER),
       CAST(sum(CASE WHEN language = 'javascript' THEN n END) AS BIGINT) AS javascript,
       CAST(sum(CASE WHEN language = 'sql' THEN n END) AS BIGINT) AS sql,
       CAST(sum(CASE WHEN language = 'java' THEN n END) AS BIGINT) AS java,
       CAST(sum(CASE WHEN language = 'c#' THEN n END) AS BIGINT) AS c_sharp,
       CAST(sum(CASE WHEN language = 'php' THEN n END) AS BIGINT) AS php,
       CAST(sum(CASE WHEN language = 'python' THEN n END) AS BIGINT) AS python,
       CAST(sum(CASE WHEN language = 'c++' THEN n END) AS BIGINT) AS cpp,
       CAST(sum(CASE WHEN language = 'ruby' THEN n END) AS BIGINT) AS ruby,
       CAST(sum(CASE WHEN language = 'c' THEN n END) AS BIGINT) AS c,
       CAST(sum(CASE WHEN language = 'objective-c' THEN n END) AS BIGINT) AS objective_c
FROM (SELECT language, count(*) AS n FROM question_mentions GROUP BY 1)
) ORDER BY month NULLS LAST
