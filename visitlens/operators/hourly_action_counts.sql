-- Actions, sessions and users per clock hour of action time.
SELECT strftime(strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d_%H') AS date_hour,
       count(*) AS actions, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM user_visit_action
GROUP BY 1
