"""Reports on the staff register: who works where, for whom and for how much."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import norm_key
from quarry.operators.hierarchy import totals_below, valid_parents
from quarry.operators.order import count_above_later
from quarry.operators.relational import band, rows_like_one
from quarry.plans.marketplace import tenure
from quarry.sources.tables import Tables

AS_OF = dt.date(2026, 1, 1)
GRADES = [(50000, "A"), (30000, "B")]
TOTAL = "decimal(38,2)"


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def staff_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each employee with job, department, city, manager, salary grade, raise,
    commission and completed years and months of service."""
    t = Tables(spark, root)
    managers = t.employees.select(F.col("employee_id").alias("_manager"), full_name().alias("manager_name"),
                                  F.col("hire_date").alias("_manager_hired"))
    places = t.departments.select("department_id", "department_name", "city")
    salary = F.col("salary").cast("double")
    raised = F.when(salary / 2 > 10000, salary * 1.1).otherwise(salary * 1.115) + 1500
    staff = tenure(t.employees, "hire_date", as_of)
    served = F.col("hire_date") <= F.lit(as_of)
    return (staff.join(places, "department_id", "left")
            .join(managers, F.col("manager_id") == F.col("_manager"), "left")
            .select("employee_id", full_name().alias("name"), "job_title", "department_name", "city", "manager_name",
                    (F.col("hire_date") < F.col("_manager_hired")).alias("hired_before_manager"),
                    F.when(salary.isNotNull(), band(F.col("salary"), GRADES, "C")).alias("grade"),
                    raised.alias("raised_salary"),
                    F.when(F.col("commission_pct").isNull(), 0.0)
                    .otherwise(salary * F.col("commission_pct").cast("double")).alias("commission"),
                    F.date_format("hire_date", "MM/dd/yy").alias("hired"),
                    F.when(served, F.col("years")).alias("years"),
                    F.when(served, F.col("months_rem")).alias("months_rem")))


def department_pay(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and pay per department, with everyone who earns its top salary.

    Employees of no known department share one row with NULL id and name.
    """
    t = Tables(spark, root)
    departments = t.departments.select("department_id", "department_name")
    staff = (t.employees.select("employee_id", "salary", "commission_pct", F.col("department_id").alias("_at"))
             .join(departments.select("department_id"), F.col("_at") == F.col("department_id"), "left"))
    pay = staff.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("salary").cast(TOTAL).alias("total_salary"),
        F.sum(F.col("salary") * F.col("commission_pct")).cast("decimal(38,4)").alias("total_commission"),
        F.avg(F.col("salary").cast("double")).alias("mean_salary"), F.max("salary").alias("max_salary"))
    same = F.col("s.department_id").eqNullSafe(F.col("p.department_id"))
    top = (staff.alias("s").join(pay.alias("p"), same & (F.col("s.salary") == F.col("p.max_salary")))
           .groupBy("p.department_id").agg(F.sort_array(F.collect_list("employee_id")).alias("top_earners")))
    nobody = F.array().cast("array<bigint>")
    rows = (pay.alias("p").join(top.alias("s"), same, "left").select("p.*", "s.top_earners"))
    return (departments.alias("d").join(rows.alias("r"), F.col("d.department_id") == F.col("r.department_id"), "full")
            .select("d.department_id", "department_name", F.coalesce("employees", F.lit(0)).alias("employees"),
                    "total_salary", "total_commission", "mean_salary", "max_salary",
                    F.coalesce("top_earners", nobody).alias("top_earners")))


def manager_teams(spark: SparkSession, root: str) -> DataFrame:
    """Headcount and pay under each manager: direct reports, and everyone below."""
    staff = valid_parents(Tables(spark, root).employees, "employee_id", "manager_id").withColumns({
        "people": F.lit(1).cast("bigint"), "paid": F.col("salary").isNotNull().cast("bigint"),
        "pay": F.coalesce("salary", F.lit(0)).cast(TOTAL)})
    direct = staff.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports"), F.sum("salary").cast(TOTAL).alias("direct_salary"))
    below = totals_below(staff.select("employee_id", "manager_id", "people", "paid", "pay"),
                         "employee_id", "manager_id", ["people", "paid", "pay"])
    names = staff.select(F.col("employee_id").alias("manager_id"), full_name().alias("name"), "department_id")
    return (direct.join(names, "manager_id").join(below.withColumnRenamed("employee_id", "manager_id"), "manager_id")
            .select("manager_id", "name", "department_id", "direct_reports", "direct_salary",
                    F.col("people").alias("all_reports"), F.when(F.col("paid") > 0, F.col("pay")).alias("all_salary")))


def same_job_as(spark: SparkSession, root: str, first_name: str = "Trenna") -> DataFrame:
    """Everyone who holds the job of the one employee with this first name."""
    staff = Tables(spark, root).employees
    return (rows_like_one(staff, norm_key(F.col("first_name")) == first_name.strip().lower(), "job_id",
                          f"employee named {first_name}")
            .select("employee_id", full_name().alias("name"), "job_title"))


def pay_compression(spark: SparkSession, root: str) -> DataFrame:
    """Employees who earn less than colleagues in the same job hired after them."""
    staff = (Tables(spark, root).employees.select("employee_id", "job_id", "hire_date", "salary")
             .dropna().withColumn("day", F.datediff("hire_date", F.lit(dt.date(1970, 1, 1)))))
    overtaken = count_above_later(staff, "job_id", "employee_id", "day", "salary")
    # one row for each job and day of hire, however many employees
    days = staff.groupBy("job_id", "day").agg(F.max("salary").alias("best"))
    later = Window.partitionBy("job_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (staff.join(overtaken, "employee_id")
            .join(days.select("job_id", "day", F.max("best").over(later).alias("top_salary")), ["job_id", "day"])
            .select("employee_id", "job_id", "salary", F.col("n").alias("overtaken_by"), "top_salary"))
