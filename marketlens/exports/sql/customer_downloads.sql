-- uses: winback_list
SELECT customer_id, zip_code, nullif(state, '') AS state, * EXCLUDE (customer_id, zip_code, state)
FROM winback_list
