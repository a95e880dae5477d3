-- The ten keywords searched in the most sessions.
WITH k AS (
    SELECT keyword, count(*) AS sessions
    FROM (SELECT DISTINCT session_id, search_keyword AS keyword FROM user_visit_action
          WHERE search_keyword IS NOT NULL AND search_keyword <> '')
    GROUP BY keyword
)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, keyword ASC) AS INTEGER) AS rank, keyword, sessions
FROM k
ORDER BY sessions DESC, keyword ASC
LIMIT 10
