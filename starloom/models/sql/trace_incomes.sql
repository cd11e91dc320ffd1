SELECT annual_income, yearly_income, count(*) AS row_count FROM incomes GROUP BY ALL
