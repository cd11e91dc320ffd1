SELECT
    marital_status,
    gender,
    CASE marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'Unknown' END
        AS marital_status_desc,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'Unknown' END AS gender_desc,
    count(*) AS row_count
FROM customers
GROUP BY ALL
