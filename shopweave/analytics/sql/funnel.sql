-- How many sessions get from a product page through the cart to checkout.
SELECT strftime(day, '%Y-%m') AS session_month, device_type, count(*) AS session_count,
       count(*) FILTER (trail LIKE '%P%') AS reached_product,
       count(*) FILTER (trail LIKE '%P%C%') AS reached_cart,
       count(*) FILTER (trail LIKE '%P%C%X%') AS reached_checkout,
       reached_checkout / session_count AS conversion
FROM (
    SELECT day, device_type, array_to_string(list_transform(pages, lambda page:
        CASE WHEN page LIKE 'product/%' THEN 'P' WHEN page = 'cart' THEN 'C'
             WHEN page = 'checkout' THEN 'X' ELSE '-' END), '') AS trail
    FROM {{current_sessions}}
)
GROUP BY session_month, device_type
