-- Every flat transaction beside each loyalty state of its customer.
SELECT * FROM {{flat_transactions}} LEFT JOIN {{loyalty_state_rollup}} USING (customer_id)
