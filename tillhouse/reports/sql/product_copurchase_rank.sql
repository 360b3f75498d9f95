WITH RECURSIVE links AS (
    SELECT a.product_id AS giver, b.product_id AS taker,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id
),
linked AS (
    SELECT giver AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY giver
),
scores(iteration, product_id, n, score) AS (
    SELECT 0, product_id, n, 1::DOUBLE / n FROM linked
    UNION ALL
    SELECT iteration + 1, taker, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM scores JOIN links ON giver = product_id
    WHERE iteration < 15
    GROUP BY iteration, taker, n
)
SELECT product_id, neighbours, score FROM linked JOIN scores USING (product_id) WHERE iteration = 15
