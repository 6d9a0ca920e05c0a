-- Each account with the smallest account that shared emails and phones connect it to.
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(trim(contact.email, ' ')) AS contact_key
    FROM web_customers WHERE contact.email LIKE '%@%'
    UNION
    SELECT customer_id, nullif(regexp_replace(contact.phone, '[^0-9]', '', 'g'), '')
    FROM web_customers
), links AS (
    SELECT DISTINCT one.customer_id, other.customer_id AS linked
    FROM contacts AS one JOIN contacts AS other USING (contact_key)
    WHERE one.customer_id <> other.customer_id
), reached(customer_id, linked) AS (
    SELECT DISTINCT customer_id, customer_id FROM web_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, links.linked
    FROM reached JOIN links ON reached.linked = links.customer_id
)
SELECT customer_id, min(linked) AS unified_id, count(*) AS group_size FROM reached GROUP BY ALL
