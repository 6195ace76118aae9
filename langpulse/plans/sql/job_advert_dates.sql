-- Parsed posting date of each distinct advert.
WITH job_rows AS (
    SELECT uniq_id, date_added, location,
           CASE WHEN regexp_full_match(date_added, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(date_added, '%m/%d/%Y') AS DATE) END AS event_date,
           list_transform(string_split(lower(sector), ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS tokens
    FROM job_adverts
)
SELECT DISTINCT uniq_id, date_added, event_date, event_date IS NOT NULL AS valid FROM job_rows
