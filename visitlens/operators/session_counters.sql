-- The sixteen counters over all profiled sessions.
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
SELECT
    count(*) AS session_count,
    count(*) FILTER (WHERE visit_length BETWEEN 1 AND 3) AS visit_length_1s_3s,
    count(*) FILTER (WHERE visit_length BETWEEN 4 AND 6) AS visit_length_4s_6s,
    count(*) FILTER (WHERE visit_length BETWEEN 7 AND 9) AS visit_length_7s_9s,
    count(*) FILTER (WHERE visit_length BETWEEN 10 AND 30) AS visit_length_10s_30s,
    count(*) FILTER (WHERE visit_length BETWEEN 31 AND 60) AS visit_length_30s_60s,
    count(*) FILTER (WHERE visit_length BETWEEN 61 AND 180) AS visit_length_1m_3m,
    count(*) FILTER (WHERE visit_length BETWEEN 181 AND 600) AS visit_length_3m_10m,
    count(*) FILTER (WHERE visit_length BETWEEN 601 AND 1800) AS visit_length_10m_30m,
    count(*) FILTER (WHERE visit_length >= 1801) AS visit_length_30m,
    count(*) FILTER (WHERE step_length BETWEEN 1 AND 3) AS step_length_1_3,
    count(*) FILTER (WHERE step_length BETWEEN 4 AND 6) AS step_length_4_6,
    count(*) FILTER (WHERE step_length BETWEEN 7 AND 9) AS step_length_7_9,
    count(*) FILTER (WHERE step_length BETWEEN 10 AND 30) AS step_length_10_30,
    count(*) FILTER (WHERE step_length BETWEEN 31 AND 60) AS step_length_30_60,
    count(*) FILTER (WHERE step_length >= 61) AS step_length_60
FROM e
