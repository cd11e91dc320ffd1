SELECT * FROM sales_2017
