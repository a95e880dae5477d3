-- Per exact city: sessions, total duration and actions, 0-second sessions.
WITH a AS (
    SELECT *, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM user_visit_action
),
s AS (
    SELECT
        session_id,
        min(user_id) AS user_id,
        coalesce(list_sort(list_distinct(list(search_keyword) FILTER (WHERE search_keyword <> ''))), []::VARCHAR[]) AS search_keywords,
        coalesce(list_sort(list_distinct(list(click_category_id) FILTER (WHERE click_category_id IS NOT NULL))), []::BIGINT[]) AS click_category_ids,
        date_diff('second', min(t), max(t)) AS visit_length,
        count(*) AS step_length,
        min(t) AS start_time
    FROM a
    GROUP BY session_id
),
e AS (
    SELECT s.*, u.age, u.professional, u.city, u.sex
    FROM s JOIN user_info u ON s.user_id = u.user_id
)
SELECT city, count(*) AS sessions, CAST(sum(visit_length) AS BIGINT) AS total_visit_length,
       CAST(sum(step_length) AS BIGINT) AS total_step_length,
       count(*) FILTER (WHERE visit_length = 0) AS zero_length_sessions
FROM e GROUP BY city
