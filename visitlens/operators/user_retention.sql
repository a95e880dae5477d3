-- Users by first active day, and how many of them were active each number of days later.
WITH d AS (
    SELECT DISTINCT user_id, CAST(try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
    FROM user_visit_action WHERE user_id IS NOT NULL AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
n AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, CAST(d.day - cohort_day AS INTEGER) AS days_after, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, ((200 * count(*) + any_value(cohort_users)) // (2 * any_value(cohort_users))) / 100 AS retention
FROM d JOIN c USING (user_id) JOIN n USING (cohort_day)
GROUP BY ALL
