-- The five products that share the most invoices with each product.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM {{basket_members}}
)
SELECT one.product_id,
       row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id)::INT
           AS pair_rank,
       other.product_id AS other_product_id, count(*) AS together,
       count(*) / one.baskets AS confidence,
       count(*) / one.baskets * (SELECT count(DISTINCT invoice_id) FROM members) / other.baskets
           AS lift
FROM members AS one JOIN members AS other USING (invoice_id)
WHERE one.product_id <> other.product_id
GROUP BY one.product_id, other.product_id, one.baskets, other.baskets
QUALIFY pair_rank <= 5
