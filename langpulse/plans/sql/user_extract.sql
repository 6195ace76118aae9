-- Every member's id and location.
SELECT id, location FROM qa_users
