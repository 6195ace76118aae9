-- Day, month, weekday and zone axes.
SELECT 'day' AS axis, CAST(i AS INTEGER) AS pos, strftime(DATE '2016-01-01' + CAST(i AS INTEGER), '%m/%d/%Y') AS label FROM range(366) t(i)
UNION ALL SELECT 'month', CAST(i AS INTEGER), monthname(make_date(2016, CAST(i + 1 AS INTEGER), 1)) FROM range(12) t(i)
UNION ALL SELECT 'weekday', CAST(i AS INTEGER), dayname(DATE '2016-01-04' + CAST(i AS INTEGER)) FROM range(7) t(i)
UNION ALL SELECT DISTINCT 'zone', CAST(CASE label WHEN 'PST' THEN 0 WHEN 'MST' THEN 1 WHEN 'CST' THEN 2 ELSE 3 END AS INTEGER), label FROM (
    SELECT CASE regexp_replace(name, '^\s+|\s+$', '', 'g') WHEN 'Pacific Time Zone' THEN 'PST' WHEN 'Mountain Time Zone' THEN 'MST'
                WHEN 'Central Time Zone' THEN 'CST' WHEN 'Eastern Time Zone' THEN 'EST' END AS label
    FROM (SELECT unnest(string_split(substr(value, 3), ',')) AS name FROM state_zones))
WHERE label IS NOT NULL
