-- The ten sessions with the most clicks in each of the ten top-ranked categories
-- (categories by clicks, orders, payments descending, then id; sessions by clicks
-- descending, then id, the null-id group last).
WITH r AS (
    SELECT row_number() OVER () AS rid, click_category_id, order_category_ids, pay_category_ids
    FROM user_visit_action
),
o AS (
    SELECT DISTINCT rid, CAST(trim(tok) AS BIGINT) AS categoryid
    FROM (SELECT rid, unnest(string_split(order_category_ids, ',')) AS tok FROM r WHERE order_category_ids IS NOT NULL)
    WHERE regexp_full_match(trim(tok), '-?[0-9]{1,18}')
),
p AS (
    SELECT DISTINCT rid, CAST(trim(tok) AS BIGINT) AS categoryid
    FROM (SELECT rid, unnest(string_split(pay_category_ids, ',')) AS tok FROM r WHERE pay_category_ids IS NOT NULL)
    WHERE regexp_full_match(trim(tok), '-?[0-9]{1,18}')
),
ev AS (
    SELECT click_category_id AS categoryid, 0 AS kind FROM r WHERE click_category_id IS NOT NULL
    UNION ALL SELECT categoryid, 1 FROM o
    UNION ALL SELECT categoryid, 2 FROM p
),
counts AS (
    SELECT categoryid,
           count(*) FILTER (WHERE kind = 0) AS click_count,
           count(*) FILTER (WHERE kind = 1) AS order_count,
           count(*) FILTER (WHERE kind = 2) AS pay_count
    FROM ev GROUP BY categoryid
),
top AS (
    SELECT categoryid,
           row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, categoryid) AS category_rank
    FROM counts
    QUALIFY category_rank <= 10
),
per_session AS (
    SELECT t.category_rank, t.categoryid, a.session_id, count(*) AS clicks
    FROM user_visit_action a JOIN top t ON a.click_category_id = t.categoryid
    GROUP BY t.category_rank, t.categoryid, a.session_id
)
SELECT CAST(category_rank AS INTEGER) AS category_rank, categoryid,
       CAST(row_number() OVER (PARTITION BY categoryid ORDER BY clicks DESC, session_id ASC NULLS LAST) AS INTEGER) AS rank,
       session_id, clicks
FROM per_session
QUALIFY rank <= 10
