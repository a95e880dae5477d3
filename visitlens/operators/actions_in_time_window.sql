-- Actions strictly between 2026-03-10 08:00:00 and 2026-03-12 20:00:00.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM user_visit_action
WHERE strptime(action_time, '%Y-%m-%d %H:%M:%S') > TIMESTAMP '2026-03-10 08:00:00'
  AND strptime(action_time, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2026-03-12 20:00:00'
