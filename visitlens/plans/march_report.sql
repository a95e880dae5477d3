-- Report row of task 1001 (its date range read from the task table, no other criteria).
WITH task_range AS (
    SELECT
        CAST(json_extract_string(task_param, '$.startDate[0]') AS DATE) AS lo,
        CAST(json_extract_string(task_param, '$.endDate[0]') AS DATE) AS hi
    FROM task WHERE task_id = 1001
),
a AS (
    SELECT *, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t
    FROM user_visit_action, task_range
    WHERE TRY_CAST(date AS DATE) BETWEEN task_range.lo AND task_range.hi
),
s AS (
    SELECT session_id, min(user_id) AS user_id, count(*) AS step_length,
           date_diff('second', min(t), max(t)) AS visit_length
    FROM a GROUP BY session_id
),
e AS (SELECT s.* FROM s JOIN user_info u ON s.user_id = u.user_id),
c AS (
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
),
r AS (
    SELECT CAST(1001 AS BIGINT) AS taskid, session_count,
        CAST((200 * visit_length_1s_3s + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_1s_3s_ratio,
        CAST((200 * visit_length_4s_6s + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_4s_6s_ratio,
        CAST((200 * visit_length_7s_9s + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_7s_9s_ratio,
        CAST((200 * visit_length_10s_30s + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_10s_30s_ratio,
        CAST((200 * visit_length_30s_60s + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_30s_60s_ratio,
        CAST((200 * visit_length_1m_3m + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_1m_3m_ratio,
        CAST((200 * visit_length_3m_10m + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_3m_10m_ratio,
        CAST((200 * visit_length_10m_30m + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_10m_30m_ratio,
        CAST((200 * visit_length_30m + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS visit_length_30m_ratio,
        CAST((200 * step_length_1_3 + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS step_length_1_3_ratio,
        CAST((200 * step_length_4_6 + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS step_length_4_6_ratio,
        CAST((200 * step_length_7_9 + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS step_length_7_9_ratio,
        CAST((200 * step_length_10_30 + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS step_length_10_30_ratio,
        CAST((200 * step_length_30_60 + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS step_length_30_60_ratio,
        CAST((200 * step_length_60 + session_count) // NULLIF(2 * session_count, 0) AS DOUBLE) / 100 AS step_length_60_ratio
    FROM c
)
SELECT * FROM r
