"""DuckDB SQL equivalents of the salary reports."""

_RANKED_STAFF_CTE = """
ranked AS (
    SELECT d.department_id, e.employee_id, e.employee_name, e.salary,
           coalesce(d.department_name, 'Missing Department') AS department,
           dense_rank() OVER (PARTITION BY d.department_name ORDER BY e.salary DESC NULLS LAST) AS name_rank,
           dense_rank() OVER (PARTITION BY d.department_id ORDER BY e.salary DESC NULLS LAST) AS id_rank
    FROM employees e FULL JOIN departments d ON d.department_id = e.department_id
)"""

DEPARTMENT_TOP_SALARIES = f"""
WITH {_RANKED_STAFF_CTE}
SELECT department, employee_name AS employee, salary FROM ranked WHERE name_rank <= 3
"""

DEPARTMENT_SALARY_RANKS = f"""
WITH {_RANKED_STAFF_CTE}
SELECT department_id, employee_id, department, salary, name_rank AS salary_rank FROM ranked
"""

DEPARTMENT_PAY_SUMMARY = f"""
WITH {_RANKED_STAFF_CTE}
SELECT department_id, department, count(employee_id) AS headcount, count(salary) AS paid_count,
       sum(salary)::DECIMAL(38, 0) AS payroll, median(salary)::DOUBLE AS median_salary,
       max(salary) AS top_salary, min(salary) FILTER (id_rank <= 3) AS top_three_floor
FROM ranked
GROUP BY department_id, department
"""
