"""DuckDB SQL equivalents of the queries in :mod:`millrace.queries.staff`."""

from millrace.queries.common_sql import to_utc_timestamp

ADULT_EMPLOYEES_SQL = """
SELECT nullif(employee_name, '') AS employee_name, age, department_id,
       nullif(departments.department_name, '') AS department_name
FROM employees
JOIN (SELECT DISTINCT department_id, department_name FROM department_budgets) departments
    USING (department_id)
WHERE age >= 18
"""

BUDGET_PATHS_SQL = """
SELECT employee_name, department_id, budget, budget_period,
       offices[1].cost_center.office AS office_1,
       offices[1].cost_center.budget_status AS budget_status_1,
       offices[2].cost_center.office AS office_2,
       offices[2].cost_center.budget_status AS budget_status_2,
       offices[3].cost_center.office AS office_3,
       offices[3].cost_center.budget_status AS budget_status_3,
       coalesce(budget_authorizer[1].cto.name, 'no CTO registered') AS cto_name,
       coalesce(budget_authorizer[1].cto.last_name, 'no CTO registered') AS cto_last_name
FROM employees JOIN department_budgets USING (department_id)
"""

FLAT_BUDGETS_SQL = """
SELECT department_id, department_name, budget, budget_period,
       offices[m].cost_center.budget_status AS offices_cost_center_budget_status,
       offices[m].cost_center.office AS offices_cost_center_office,
       budget_authorizer[n].cto.last_name AS budget_authorizer_cto_last_name,
       budget_authorizer[n].cto.name AS budget_authorizer_cto_name,
       budget_authorizer[n].cto.office AS budget_authorizer_cto_office
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(budget_authorizer), 1))) AS n
    FROM (SELECT *, unnest(generate_series(1, greatest(len(offices), 1))) AS m
          FROM department_budgets)
)
"""

EMPLOYEE_FLAT_BUDGETS_SQL = f"""
SELECT department_id, employee_name, budgets.department_name, budget, budget_period,
       offices_cost_center_office, budget_authorizer_cto_name
FROM employees JOIN ({FLAT_BUDGETS_SQL}) budgets USING (department_id)
"""

BUDGET_PER_HEAD_SQL = """
WITH yearly AS (
    SELECT DISTINCT * FROM department_budgets
    WHERE department_id IS NOT NULL AND budget_period = 'year'
), centers AS (
    SELECT department_id, unnest(offices, recursive := true) FROM yearly
), figures AS (
    SELECT department_id, sum(budget)::BIGINT AS yearly_budget,
           (SELECT count(DISTINCT office) FROM centers
            WHERE centers.department_id = yearly.department_id AND budget_status = 'approved'
           ) AS approved_offices,
           (SELECT count(DISTINCT employee_id) FROM employees
            WHERE employees.department_id = yearly.department_id AND age >= 18) AS adult_count
    FROM yearly
    GROUP BY department_id
)
SELECT *, yearly_budget / nullif(adult_count, 0) AS budget_per_head FROM figures
"""

_WITH_HIRES = f"""
WITH hires AS (
    SELECT department_name, employee_id, {to_utc_timestamp("hire_timestamp")} AS hire_timestamp
    FROM employees
), closed_until AS (
    SELECT date_trunc('millisecond', max(hire_timestamp)) - INTERVAL 10 MINUTE FROM hires
), teams AS (
    SELECT department_name, hire_timestamp, count(employee_id) AS employee_count,
           max(hire_timestamp) AS max_hire_timestamp
    FROM hires GROUP BY ALL HAVING employee_count > 1
), windows AS (
    SELECT department_name, time_bucket(INTERVAL 10 MINUTE, hire_timestamp) AS window_start,
           count(employee_id) AS employee_count, max(hire_timestamp) AS max_hire_timestamp
    FROM hires WHERE hire_timestamp IS NOT NULL GROUP BY ALL HAVING employee_count > 1
)"""

LARGE_TEAMS_SQL = f"{_WITH_HIRES} FROM teams"

CLOSED_LARGE_TEAMS_SQL = (
    f"{LARGE_TEAMS_SQL} WHERE hire_timestamp <= (FROM closed_until)"
)

HIRING_WINDOWS_SQL = f"{_WITH_HIRES} FROM windows"

CLOSED_HIRING_WINDOWS_SQL = f"""{HIRING_WINDOWS_SQL}
WHERE window_start + INTERVAL 10 MINUTE <= (FROM closed_until)
"""
