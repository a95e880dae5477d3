-- Accounts that share sessions, directly or through other accounts, in groups.
WITH RECURSIVE p AS (SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE session_id IS NOT NULL AND user_id IS NOT NULL),
e AS (SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM p x JOIN p y USING (session_id) WHERE x.user_id <> y.user_id),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
s AS (
    SELECT user_id, count(*) AS shared_sessions
    FROM p JOIN (SELECT session_id FROM p GROUP BY session_id HAVING count(*) > 1) USING (session_id) GROUP BY user_id
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_accounts, any_value(shared_sessions) AS shared_sessions
FROM r JOIN s ON s.user_id = a GROUP BY a
