SELECT customer_key, full_name FROM dim_customer
UNION ALL SELECT -1, 'Unknown'
