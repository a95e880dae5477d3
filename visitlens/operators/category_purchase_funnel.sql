-- Sessions that clicked, then ordered, then paid for each category.
WITH a AS (
    SELECT session_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t,
           click_category_id, order_category_ids, pay_category_ids
    FROM user_visit_action WHERE session_id IS NOT NULL
),
o AS (
    SELECT session_id, t, try_cast(trim(tok) AS BIGINT) AS categoryid
    FROM (SELECT session_id, t, unnest(string_split(order_category_ids, ',')) AS tok FROM a WHERE t IS NOT NULL)
    WHERE regexp_full_match(trim(tok), '-?[0-9]+')
),
p AS (
    SELECT session_id, t, try_cast(trim(tok) AS BIGINT) AS categoryid
    FROM (SELECT session_id, t, unnest(string_split(pay_category_ids, ',')) AS tok FROM a WHERE t IS NOT NULL)
    WHERE regexp_full_match(trim(tok), '-?[0-9]+')
),
clicked AS (
    SELECT session_id, click_category_id AS categoryid, min(t) AS t
    FROM a WHERE t IS NOT NULL AND click_category_id IS NOT NULL GROUP BY ALL
),
ordered AS (
    SELECT c.session_id, c.categoryid, min(o.t) AS t
    FROM clicked c JOIN o ON o.session_id = c.session_id AND o.categoryid = c.categoryid AND o.t >= c.t GROUP BY ALL
),
paid AS (
    SELECT DISTINCT b.session_id, b.categoryid
    FROM ordered b JOIN p ON p.session_id = b.session_id AND p.categoryid = b.categoryid AND p.t >= b.t
)
SELECT c.categoryid, count(*) AS clicked_sessions, count(b.session_id) AS ordered_sessions, count(d.session_id) AS paid_sessions
FROM clicked c
LEFT JOIN ordered b ON b.session_id = c.session_id AND b.categoryid = c.categoryid
LEFT JOIN paid d ON d.session_id = c.session_id AND d.categoryid = c.categoryid
GROUP BY c.categoryid
