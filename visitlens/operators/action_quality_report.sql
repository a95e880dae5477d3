-- Rows of the action log failing each data-quality check.
WITH a AS (
    SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t, TRY_CAST(date AS DATE) AS d
    FROM user_visit_action
)
SELECT 'null_date' AS check_name, count(*) FILTER (WHERE date IS NULL) AS failing_rows FROM a
UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM a
UNION ALL SELECT 'null_session_id', count(*) FILTER (WHERE session_id IS NULL) FROM a
UNION ALL SELECT 'bad_action_time', count(*) FILTER (WHERE t IS NULL) FROM a
UNION ALL SELECT 'late_landing', count(*) FILTER (WHERE d IS NOT NULL AND t IS NOT NULL AND CAST(t AS DATE) <> d) FROM a
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
    FROM (SELECT count(*) AS c FROM user_visit_action GROUP BY date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids)
UNION ALL SELECT 'no_profile', count(*) FILTER (
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL)) FROM a
