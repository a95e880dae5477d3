-- Ordered products per session, over the log and the view feed_rows of the feed's accepted actions.
WITH a AS (
    SELECT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS t FROM (
        SELECT session_id, user_id, action_time, search_keyword, order_product_ids, pay_product_ids FROM user_visit_action
        UNION ALL
        SELECT session_id, user_id, action_time, search_keyword, order_product_ids, pay_product_ids FROM feed_rows
    ) WHERE session_id IS NOT NULL
),
o AS (SELECT session_id, t, trim(unnest(string_split(order_product_ids, ','))) AS tok FROM a WHERE t IS NOT NULL),
p AS (SELECT session_id, t, trim(unnest(string_split(pay_product_ids, ','))) AS tok FROM a WHERE t IS NOT NULL),
ordered AS (
    SELECT session_id, try_cast(tok AS BIGINT) AS product_id, min(t) AS ordered_at
    FROM o WHERE regexp_full_match(tok, '-?[0-9]+') GROUP BY ALL
),
paid AS (
    SELECT session_id, product_id, min(t) AS paid_at
    FROM ordered JOIN p USING (session_id)
    WHERE regexp_full_match(tok, '-?[0-9]+') AND try_cast(tok AS BIGINT) = product_id AND t >= ordered_at GROUP BY ALL
),
u AS (SELECT session_id, min(user_id) AS user_id FROM a WHERE t IS NOT NULL GROUP BY session_id),
k AS (
    SELECT session_id, ordered_at, search_keyword,
           row_number() OVER (PARTITION BY session_id, ordered_at ORDER BY t DESC, search_keyword DESC) AS place
    FROM (SELECT DISTINCT session_id, ordered_at FROM ordered) JOIN a USING (session_id)
    WHERE t <= ordered_at AND search_keyword <> ''
),
f AS (
    SELECT session_id, ordered_at, c.*,
           row_number() OVER (PARTITION BY session_id, ordered_at ORDER BY updated_at DESC, change_id DESC) AS place
    FROM (SELECT DISTINCT session_id, ordered_at FROM ordered) JOIN u USING (session_id)
    JOIN profile_change c ON c.user_id = u.user_id AND c.updated_at <= ordered_at
)
SELECT o.session_id, o.product_id, u.user_id, o.ordered_at, paid.paid_at, k.search_keyword,
       f.change_id, f.age, f.professional, f.city, f.sex
FROM ordered o JOIN u USING (session_id)
LEFT JOIN paid ON paid.session_id = o.session_id AND paid.product_id = o.product_id
LEFT JOIN k ON k.session_id = o.session_id AND k.ordered_at = o.ordered_at AND k.place = 1
LEFT JOIN f ON f.session_id = o.session_id AND f.ordered_at = o.ordered_at AND f.place = 1
