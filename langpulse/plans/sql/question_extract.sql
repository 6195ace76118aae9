-- 2016 questions, columns unchanged.
SELECT id, creation_date, tags, owner_user_id FROM questions WHERE creation_date >= TIMESTAMP '2016-01-01' AND creation_date < TIMESTAMP '2017-01-01'
