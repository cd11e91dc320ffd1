-- The common table expressions that every job's definition may read.
WITH
sales AS (
    SELECT 'sales_2015' AS source_table, * FROM sales_2015
    UNION ALL BY NAME SELECT 'sales_2016' AS source_table, * FROM sales_2016
    UNION ALL BY NAME SELECT 'sales_2017' AS source_table, * FROM sales_2017
),
-- Order lines from the yearly tables and from the feed, with exact money.
cleaned_lines AS (
    SELECT
        * EXCLUDE (
            order_quantity, unit_price, product_standard_cost, discount_amount, tax_amount, freight
        ),
        CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS order_day,
        coalesce(order_quantity, 0) AS order_quantity,
        coalesce(try_cast(unit_price::VARCHAR AS DECIMAL(18, 4)), 0) AS unit_price,
        coalesce(try_cast(product_standard_cost::VARCHAR AS DECIMAL(18, 4)), 0)
            AS product_standard_cost,
        coalesce(try_cast(discount_amount::VARCHAR AS DECIMAL(18, 4)), 0) AS discount_amount,
        coalesce(try_cast(tax_amount::VARCHAR AS DECIMAL(18, 4)), 0) AS tax_amount,
        coalesce(try_cast(freight::VARCHAR AS DECIMAL(18, 4)), 0) AS freight,
        unit_price IS NOT NULL AND NOT isnan(unit_price) AS has_price
    FROM (
        SELECT * FROM sales
        UNION ALL BY NAME SELECT DISTINCT 'sales_feed' AS source_table, * FROM sales_feed
    )
),
priced_lines AS (
    SELECT
        *,
        order_day IS NOT NULL AND product_key IS NOT NULL AND customer_key IS NOT NULL AS is_fact,
        (year(order_day) * 10000 + month(order_day) * 100 + day(order_day))::INTEGER AS date_key,
        (year(order_day) * 100 + month(order_day))::INTEGER AS month_key,
        (order_quantity * unit_price::DECIMAL(38, 4))::DECIMAL(38, 4) AS sales_amount,
        (order_quantity * product_standard_cost::DECIMAL(38, 4))::DECIMAL(38, 4) AS total_cost,
        sales_amount - total_cost AS profit_amount,
        sales_amount - discount_amount AS net_sales_amount
    FROM cleaned_lines
),
facts AS (SELECT * FROM priced_lines WHERE source_table <> 'sales_feed' AND is_fact),
messages AS (SELECT * FROM priced_lines WHERE source_table = 'sales_feed'),
current_lines AS (
    SELECT * FROM messages
    WHERE is_fact AND order_number IS NOT NULL AND order_line_item IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_number, order_line_item ORDER BY received_at DESC, feed_id DESC
    ) = 1
),
merged_facts AS (
    SELECT * FROM facts ANTI JOIN current_lines USING (order_number, order_line_item)
    UNION ALL SELECT * FROM current_lines
),
basket_items AS (
    SELECT DISTINCT order_number, product_key FROM facts
    WHERE order_quantity > 0 AND order_number IS NOT NULL
),
calendar_days AS (
    SELECT DISTINCT try_cast(calendar_date AS DATE) AS day FROM calendar
    WHERE regexp_full_match(calendar_date, '\d{4}-\d\d-\d\d') AND calendar_date >= '0001'
        AND try_cast(calendar_date AS DATE) IS NOT NULL
),
dim_date AS (
    SELECT
        (year(day) * 10000 + month(day) * 100 + day(day))::INTEGER AS date_key,
        year(day)::INTEGER AS year,
        quarter(day)::INTEGER AS quarter,
        month(day)::INTEGER AS month,
        monthname(day) AS month_name
    FROM calendar_days
),
born_customers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(birth_date, '\d{4}-\d\d-\d\d') AND birth_date >= '0001'
            THEN try_cast(birth_date AS DATE) END AS birthday
    FROM customers
),
dim_customer AS (
    SELECT
        customer_key,
        CASE WHEN prefix <> '' THEN prefix || ' ' ELSE '' END || first_name || ' ' || last_name
            AS full_name,
        first_name,
        last_name,
        coalesce(email_address, '') AS email_address,
        coalesce(birthday, DATE '1900-01-01') AS birth_date,
        CASE WHEN birthday <> DATE '1900-01-01' THEN 2018 - year(birthday) END::INTEGER AS age,
        coalesce(marital_status, 'U') AS marital_status,
        CASE marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Unknown' END
            AS marital_status_desc,
        coalesce(gender, 'U') AS gender,
        CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender_desc,
        coalesce(education_level, 'Unknown') AS education,
        coalesce(occupation, 'Unknown') AS occupation,
        coalesce(home_owner, 'Unknown') AS home_owner,
        city,
        TIMESTAMP '2018-01-01' AS load_date
    FROM born_customers
),
incomes AS (
    SELECT
        *,
        regexp_replace(coalesce(annual_income, '0'), '[$, ]', '', 'g') AS digits,
        CASE WHEN regexp_full_match(digits, '-?\d+(\.\d+)?') THEN try_cast(digits AS DOUBLE) END
            AS yearly_income,
        CASE
            WHEN yearly_income < 25000 THEN 'Low'
            WHEN yearly_income < 75000 THEN 'Medium'
            WHEN yearly_income < 150000 THEN 'High'
            WHEN yearly_income IS NOT NULL THEN 'Very High'
        END AS income_group
    FROM customers
),
dim_product AS (
    SELECT
        p.product_key,
        p.product_name,
        coalesce(p.product_color, 'N/A') AS color,
        coalesce(p.product_size, 'N/A') AS size,
        p.product_price,
        p.product_cost,
        coalesce(s.product_subcategory_key, -1) AS product_subcategory_key,
        coalesce(s.subcategory_name, 'Unknown') AS product_subcategory_name,
        coalesce(c.product_category_key, -1) AS product_category_key,
        coalesce(c.category_name, 'Unknown') AS product_category_name,
        TIMESTAMP '2018-01-01' AS load_date
    FROM products p
    LEFT JOIN product_subcategories s ON s.product_subcategory_key = p.product_subcategory_key
    LEFT JOIN product_categories c ON c.product_category_key = s.product_category_key
),
dim_territory AS (
    SELECT
        *,
        continent || ' > ' || country || ' > ' || region AS geography_path,
        TIMESTAMP '2018-01-01' AS load_date
    FROM (
        SELECT
            sales_territory_key AS territory_key,
            coalesce(nullif(continent, ''), 'Unknown') AS continent,
            coalesce(nullif(country, ''), 'Unknown') AS country,
            coalesce(nullif(region, ''), 'Unknown') AS region
        FROM territories
    )
),
-- Each customer's tracked values at every instant at which an update took effect.
customer_states AS (
    SELECT
        customer_key,
        changed_at AS valid_from,
        update_id,
        city,
        coalesce(marital_status, 'U') AS marital_status,
        coalesce(occupation, 'Unknown') AS occupation
    FROM customer_updates
    WHERE customer_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_key, changed_at ORDER BY update_id DESC) = 1
)
