-- Sessions whose rows land on two or more dates.
SELECT session_id, min(CAST(date AS DATE)) AS first_date, max(CAST(date AS DATE)) AS last_date,
       count(DISTINCT date) AS dates, count(*) AS actions
FROM user_visit_action
WHERE session_id IS NOT NULL AND date IS NOT NULL
GROUP BY session_id
HAVING count(DISTINCT date) >= 2
