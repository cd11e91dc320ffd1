SELECT age, count(*) AS row_count FROM dim_customer GROUP BY ALL
