-- Each session with the latest profile that its user had saved by its start.
WITH s AS (
    SELECT session_id, min(user_id) AS user_id, count(*) AS step_length,
           min(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS start_time,
           max(strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS end_time
    FROM user_visit_action GROUP BY session_id
),
m AS (
    SELECT s.*, c.change_id, c.updated_at, c.age, c.professional, c.city, c.sex,
           row_number() OVER (PARTITION BY s.session_id ORDER BY c.updated_at DESC NULLS LAST, c.change_id DESC) AS place
    FROM s LEFT JOIN profile_change c ON c.user_id = s.user_id AND c.updated_at <= s.start_time
)
SELECT session_id, user_id, start_time, date_diff('second', start_time, end_time) AS visit_length, step_length,
       change_id, updated_at, age, professional, city, sex
FROM m WHERE place = 1
