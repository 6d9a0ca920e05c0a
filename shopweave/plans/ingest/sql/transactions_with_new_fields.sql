-- The staged transactions, and those of the accepted payloads with their referral and coupon.
WITH items AS (
    SELECT unnest(items) AS item FROM {{judged_units}} WHERE source = 'web' AND reason IS NULL
), elements AS (
    SELECT item, unnest([NULL]) AS at_least_one_row, unnest(item -> '$.transactions[*]') AS txn
    FROM items
)
SELECT *, NULL AS referral_source, NULL AS referral_level, NULL AS txn_coupon
FROM {{flat_transactions}}
UNION ALL
SELECT item ->> 'customer_id', item ->> 'name', item ->> 'region', item ->> 'signup_date',
       item ->> '$.contact.email', item ->> '$.contact.address.city',
       item ->> '$.contact.address.country', txn ->> 'txn_id', (txn ->> 'amount')::DOUBLE,
       txn ->> 'currency', txn ->> 'category', txn ->> 'status', txn ->> 'timestamp',
       (item ->> '$.preferences.newsletter')::BOOLEAN,
       CASE WHEN json_type(item, '$.referral.source') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
            THEN item ->> '$.referral.source' END,
       CASE WHEN json_type(item, '$.referral.level') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(item ->> '$.referral.level' AS BIGINT) END,
       CASE WHEN json_type(txn, '$.coupon') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
            THEN txn ->> 'coupon' END
FROM elements
