-- Every path of the two JSON feeds with its declared type.
SELECT source, unnest(string_split(paths, ' ')) AS path, data_type
FROM (VALUES
    ('web', 'struct', 'contact contact.address transactions[] preferences'),
    ('web', 'array', 'transactions preferences.channels'),
    ('web', 'string', 'customer_id name region signup_date contact.email contact.phone'),
    ('web', 'string', 'contact.address.city contact.address.state contact.address.country'),
    ('web', 'string', 'contact.address.zip transactions[].txn_id transactions[].currency'),
    ('web', 'string', 'transactions[].category transactions[].timestamp transactions[].status'),
    ('web', 'string', 'preferences.channels[]'),
    ('web', 'double', 'transactions[].amount'),
    ('web', 'boolean', 'preferences.newsletter'),
    ('engagement', 'struct', 'sessions[] sessions[].device loyalty'),
    ('engagement', 'array', 'sessions sessions[].pages_viewed'),
    ('engagement', 'string', 'customer_id sessions[].session_id sessions[].device.type'),
    ('engagement', 'string', 'sessions[].device.os sessions[].device.app_version'),
    ('engagement', 'string', 'sessions[].pages_viewed[] sessions[].date'),
    ('engagement', 'string', 'loyalty.tier loyalty.last_updated'),
    ('engagement', 'bigint', 'sessions[].duration_sec loyalty.points')
) AS declared(source, data_type, paths)
