-- User ids stored more than once, and whether their rows differ.
WITH d AS (
    SELECT user_id, username, name, age, professional, city, sex, count(*) AS c
    FROM user_info WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, CAST(sum(c) AS BIGINT) AS profile_rows, count(*) AS distinct_profiles,
       count(*) > 1 AS conflicting
FROM d GROUP BY user_id HAVING sum(c) >= 2
