-- uses: returns
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY month_start DESC) AS age FROM return_months),
codes AS (SELECT org_code, list(age) AS ages FROM returns JOIN numbered USING (month_start) GROUP BY 1)
SELECT org_code, month_start AS missed_month, list_has_any(ages, [age - 1, age - 2]) AS came_back
FROM codes JOIN numbered ON list_contains(ages, age + 1) AND NOT list_contains(ages, age)
WHERE age BETWEEN 3 AND 9
