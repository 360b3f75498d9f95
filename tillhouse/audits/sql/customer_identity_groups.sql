-- A name matches each pattern with one wildcard, which stands for a single code point or for none.
WITH RECURSIVE cuts AS (
    SELECT customer_id, name, unnest(range(length(name) + 1)) AS cut
    FROM (SELECT customer_id, lower(trim(customer_name, ' ')) AS name FROM current_customers)
    WHERE length(name) >= 5
),
patterns AS (
    SELECT customer_id, left(name, cut) AS head, unnest([substr(name, cut + 1), substr(name, cut + 2)]) AS tail
    FROM cuts
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM patterns a JOIN patterns b USING (head, tail)
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM current_customers
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
