SELECT customer_key, yearly_income, income_group, coalesce(total_children, 0) AS total_children
FROM incomes
