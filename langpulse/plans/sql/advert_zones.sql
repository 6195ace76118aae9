-- State code and zone of each distinct advert.
WITH state_lookup AS (
    SELECT * FROM (
        SELECT substr(value, 1, 2) AS state,
               CASE regexp_replace(split_part(substr(value, 3), ',', 1), '^\s+|\s+$', '', 'g') WHEN 'Pacific Time Zone' THEN 'PST' WHEN 'Mountain Time Zone' THEN 'MST' WHEN 'Central Time Zone' THEN 'CST' WHEN 'Eastern Time Zone' THEN 'EST' END AS timezone
        FROM state_zones)
    WHERE timezone IS NOT NULL
)
SELECT a.uniq_id, a.location, a.state, s.timezone
FROM (SELECT DISTINCT uniq_id, location, regexp_extract(location, '[^ ]*$') AS state FROM job_adverts) a
LEFT JOIN state_lookup s ON a.state = s.state
