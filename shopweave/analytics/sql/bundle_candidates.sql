-- Every frequent product set, grown product by product together with the invoices that hold it.
WITH RECURSIVE members AS MATERIALIZED {{basket_members}},
limits AS (
    SELECT count(DISTINCT invoice_id) AS baskets, greatest(10, ceil(baskets / 500)) AS needed
    FROM members
), sets(products, invoices) AS (
    SELECT [product_id], list(invoice_id) FROM members
    GROUP BY product_id HAVING count(*) >= (SELECT needed FROM limits)
    UNION ALL
    SELECT list_append(products, product_id), list(invoice_id)
    FROM (SELECT products, unnest(invoices) AS invoice_id FROM sets) JOIN members USING (invoice_id)
    WHERE product_id > products[-1]
    GROUP BY products, product_id HAVING count(*) >= (SELECT needed FROM limits)
)
SELECT array_to_string(sets.products, '|') AS products, len(sets.products)::INT AS set_size,
       len(invoices) AS basket_count, len(invoices) / (SELECT baskets FROM limits) AS support
FROM sets
