-- Clicks, orders and payments per category id (each list id once per row).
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
)
SELECT categoryid,
       count(*) FILTER (WHERE kind = 0) AS click_count,
       count(*) FILTER (WHERE kind = 1) AS order_count,
       count(*) FILTER (WHERE kind = 2) AS pay_count
FROM ev GROUP BY categoryid
