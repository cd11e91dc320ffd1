SELECT
    income_group,
    count(*) AS row_count,
    min(yearly_income) AS lowest_income,
    max(yearly_income) AS highest_income
FROM incomes
GROUP BY ALL
