-- Actions landing from 2026-03-01 to 2026-03-07.
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM user_visit_action
WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-07'
