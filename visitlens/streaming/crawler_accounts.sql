-- Accounts with over 60 actions within 300 seconds, over the view feed_rows of the feed's accepted actions.
WITH a AS (
    SELECT user_id, strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM feed_rows WHERE user_id IS NOT NULL
),
l AS (
    SELECT user_id, t, count(*) OVER (
        PARTITION BY user_id ORDER BY t RANGE BETWEEN INTERVAL 299 SECONDS PRECEDING AND CURRENT ROW
    ) AS load FROM a
)
SELECT user_id, min(t) FILTER (WHERE load > 60) AS flagged_at, max(load) AS peak_actions
FROM l GROUP BY user_id HAVING max(load) > 60
