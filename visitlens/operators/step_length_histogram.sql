-- Sessions per action-count bucket (no profile join).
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
b(bucket, lo, hi, pos) AS (
    VALUES
        ('1_3', 1, 3, 0),
        ('4_6', 4, 6, 1),
        ('7_9', 7, 9, 2),
        ('10_30', 10, 30, 3),
        ('30_60', 31, 60, 4),
        ('60', 61, NULL, 5)
)
SELECT b.bucket, CAST((SELECT count(*) FROM s WHERE s.step_length >= b.lo AND (b.hi IS NULL OR s.step_length <= b.hi)) AS BIGINT) AS sessions
FROM b
ORDER BY b.pos
