-- Pairs of products that share an order, and the orders of each.
WITH r AS (SELECT row_number() OVER () AS rid, order_product_ids FROM user_visit_action WHERE order_product_ids IS NOT NULL),
i AS (
    SELECT DISTINCT rid, try_cast(trim(tok) AS BIGINT) AS product
    FROM (SELECT rid, unnest(string_split(order_product_ids, ',')) AS tok FROM r)
    WHERE regexp_full_match(trim(tok), '-?[0-9]+')
),
n AS (SELECT product, count(*) AS orders FROM i GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b
FROM i a JOIN i b ON a.rid = b.rid AND a.product < b.product
JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product
GROUP BY a.product, b.product
