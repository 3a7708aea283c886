-- Users of the change log without an account row.
SELECT h.region, h.user_id, COUNT(*) AS versions
FROM profile_history h
WHERE NOT EXISTS (SELECT 1 FROM user_accounts u WHERE u.region = h.region AND u.id = h.user_id)
GROUP BY h.region, h.user_id
