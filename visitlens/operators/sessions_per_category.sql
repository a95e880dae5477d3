-- Sessions (the null-id group as one) that clicked each category.
SELECT categoryid, count(*) AS sessions
FROM (SELECT DISTINCT session_id, click_category_id AS categoryid FROM user_visit_action WHERE click_category_id IS NOT NULL)
GROUP BY categoryid
