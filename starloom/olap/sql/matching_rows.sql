SELECT * FROM dim_customer WHERE marital_status = 'M' AND home_owner = 'N'
