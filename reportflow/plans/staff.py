"""Salary reports by department."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from reportflow.operators.joins import full_lookup_join
from reportflow.operators.ranking import dense_rank, top_k_with_ties
from reportflow.operators.windows import RunningSum, Total, with_window_columns
from reportflow.runtime.sizing import materialize_if_large
from reportflow.sources.tables import read_table

__all__ = [
    "department_pay_summary",
    "department_salary_ranks",
    "department_top_salaries",
]

# The label for staff without a known department and for departments without a name.
MISSING_DEPARTMENT = "Missing Department"


def department_top_salaries(
    spark: SparkSession, data_dir: str, *, top: int = 3
) -> DataFrame:
    """Return employees who earn one of their department's ``top`` highest distinct salaries, including ties.

    Departments with the same name are ranked together, and an empty department has a null employee and salary.
    The missing-department label is applied after ranking, so a real department with that name is ranked separately.
    """
    staff = _read_staff_with_departments(spark, data_dir).select(
        "department_name", "employee_name", "salary"
    )
    top_earners = top_k_with_ties(
        materialize_if_large(staff), ["department_name"], "salary", top
    )
    return top_earners.select(
        _department_label(), col("employee_name").alias("employee"), "salary"
    )


def department_salary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank employees by salary within each department name, including a row for each empty department."""
    staff = _read_staff_with_departments(spark, data_dir).drop("employee_name")
    ranked = dense_rank(
        materialize_if_large(staff), ["department_name"], "salary", "salary_rank"
    )
    return ranked.select(
        "department_id", "employee_id", _department_label(), "salary", "salary_rank"
    )


def department_pay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's headcount, payroll, exact median, top salary and top-three salary threshold.

    Staff without a known department are grouped into one extra row. The median is derived from cumulative
    counts over the distinct salaries, which avoids collecting a department's salaries in a single task.
    """
    salary = col("salary")
    earners = col("earners")
    salary_counts = (
        _read_staff_with_departments(spark, data_dir)
        .groupBy("department_id", "department_name", "salary")
        .agg(count("employee_id").alias("staff"), count("salary").alias("earners"))
    )
    ranked = with_window_columns(
        salary_counts,
        ["department_id"],
        ["salary"],
        descending=True,
        salary_rank=RunningSum(lit(1)),
        earners_so_far=RunningSum(earners),
        all_earners=Total(earners),
    )
    # The median position falls within one salary's cumulative count range, or exactly on the boundary between two.
    cumulative_earners = col("earners_so_far")
    is_median_row = col("all_earners").between(
        2 * (cumulative_earners - earners), 2 * cumulative_earners
    )
    decimal_salary = salary.cast("decimal(19,0)")
    return ranked.groupBy("department_id", _department_label()).agg(
        F.sum("staff").alias("headcount"),
        F.sum(earners).alias("paid_count"),
        F.sum(decimal_salary * earners).alias("payroll"),
        avg(when(is_median_row, decimal_salary)).cast("double").alias("median_salary"),
        F.max(salary).alias("top_salary"),
        F.min(when(col("salary_rank") <= 3, salary)).alias("top_three_floor"),
    )


def _read_staff_with_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    employees = read_table(spark, data_dir, "employees")
    return full_lookup_join(
        employees, read_table(spark, data_dir, "departments"), "department_id"
    )


def _department_label() -> Column:
    return coalesce("department_name", lit(MISSING_DEPARTMENT)).alias("department")
