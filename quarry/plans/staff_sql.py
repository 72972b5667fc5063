"""The staff reports written as plain SQL (DuckDB dialect)."""

STAFF_REPORT_SQL = """
WITH e AS (
  SELECT *, 12 * (2026 - year(hire_date)) + 1 - month(hire_date)
            - CASE WHEN day(hire_date) > 1 THEN 1 ELSE 0 END AS months,
         hire_date <= DATE '2026-01-01' AS served
  FROM employees)
SELECT e.employee_id, e.first_name || ' ' || e.last_name AS name, e.job_title,
       d.department_name, d.city, m.first_name || ' ' || m.last_name AS manager_name,
       e.hire_date < m.hire_date AS hired_before_manager,
       CASE WHEN e.salary >= 50000 THEN 'A' WHEN e.salary >= 30000 THEN 'B'
            WHEN e.salary IS NOT NULL THEN 'C' END AS grade,
       CAST(e.salary AS DOUBLE) * CASE WHEN e.salary / 2 > 10000 THEN 1.1 ELSE 1.115 END + 1500
         AS raised_salary,
       CASE WHEN e.commission_pct IS NULL THEN 0.0
            ELSE CAST(e.salary AS DOUBLE) * CAST(e.commission_pct AS DOUBLE) END AS commission,
       strftime(e.hire_date, '%m/%d/%y') AS hired,
       CAST(CASE WHEN served THEN months // 12 END AS INTEGER) AS years,
       CAST(CASE WHEN served THEN months % 12 END AS INTEGER) AS months_rem
FROM e LEFT JOIN departments d USING (department_id)
LEFT JOIN employees m ON m.employee_id = e.manager_id
"""

DEPARTMENT_PAY_SQL = """
WITH s AS (
  SELECT e.*, d.department_id AS home FROM employees e LEFT JOIN departments d USING (department_id)
), p AS (
  SELECT home, COUNT(*) AS employees, SUM(salary) AS total_salary,
         SUM(salary * commission_pct) AS total_commission,
         AVG(CAST(salary AS DOUBLE)) AS mean_salary, MAX(salary) AS max_salary
  FROM s GROUP BY home
), t AS (
  SELECT s.home, list(employee_id ORDER BY employee_id) AS top_earners
  FROM s JOIN p ON s.home IS NOT DISTINCT FROM p.home AND s.salary = p.max_salary GROUP BY s.home)
SELECT d.department_id, d.department_name, COALESCE(p.employees, 0) AS employees, p.total_salary,
       p.total_commission, p.mean_salary, p.max_salary, COALESCE(t.top_earners, []) AS top_earners
FROM p LEFT JOIN t ON p.home IS NOT DISTINCT FROM t.home
FULL JOIN departments d ON d.department_id = p.home
"""

MANAGER_TEAMS_SQL = """
WITH RECURSIVE link AS (
  SELECT e.employee_id AS e, m.employee_id AS m
  FROM employees e JOIN employees m ON m.employee_id = e.manager_id AND e.employee_id <> m.employee_id
), below AS (
  SELECT m, e FROM link
  UNION
  SELECT below.m, link.e FROM below JOIN link ON link.m = below.e
), deep AS (
  SELECT m, COUNT(*) AS all_reports, SUM(salary) AS all_salary
  FROM below JOIN employees ON employee_id = e WHERE e <> m GROUP BY m
), direct AS (
  SELECT m, COUNT(*) AS direct_reports, SUM(salary) AS direct_salary
  FROM link JOIN employees ON employee_id = e GROUP BY m)
SELECT employee_id AS manager_id, first_name || ' ' || last_name AS name, department_id,
       direct_reports, direct_salary, all_reports, all_salary
FROM employees JOIN direct ON direct.m = employee_id JOIN deep ON deep.m = employee_id
"""

SAME_JOB_SQL = """
SELECT employee_id, first_name || ' ' || last_name AS name, job_title FROM employees
WHERE job_id = (SELECT job_id FROM employees WHERE lower(trim(first_name)) = 'trenna')
"""

PAY_COMPRESSION_SQL = """
SELECT a.employee_id, a.job_id, a.salary, COUNT(*) AS overtaken_by, MAX(b.salary) AS top_salary
FROM employees a JOIN employees b
  ON a.job_id = b.job_id AND b.hire_date > a.hire_date AND b.salary > a.salary
GROUP BY ALL
"""
