-- Sessions whose rows carry two or more distinct user ids.
SELECT session_id,
       list_sort(list_distinct(list(user_id) FILTER (WHERE user_id IS NOT NULL))) AS user_ids,
       min(user_id) AS owner_user_id,
       count(*) AS step_length
FROM user_visit_action
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING count(DISTINCT user_id) >= 2
