-- Each user's actions, cut wherever the user paused for more than 30 minutes.
WITH a AS (
    SELECT user_id, session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action WHERE user_id IS NOT NULL AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
p AS (SELECT *, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS previous FROM a),
s AS (
    SELECT *, sum(CASE WHEN previous IS NULL OR date_diff('second', previous, t) > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY t) AS number
    FROM p
)
SELECT user_id, min(t) AS start_time, date_diff('second', min(t), max(t)) AS visit_length, count(*) AS step_length,
       count(DISTINCT session_id) AS logged_sessions
FROM s GROUP BY user_id, number
