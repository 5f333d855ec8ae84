"""The four metric views: workforce headcount, compensation, training, benefits."""

from __future__ import annotations

from staffline.plans.metrics import Dimension, Measure, MetricView, mean, median, pct, people, total

ACTIVE = "EMPL_STATUS = 'A'"
DONE = "COMPLETION_STATUS = 'Completed'"


def _dims(*specs: tuple) -> tuple[Dimension, ...]:
    return tuple(Dimension(*spec) for spec in specs)


SERVICE_LINE = ("service_line", "SERVICE_LINE", "Service Line", ("kind of care",))
DEPARTMENT = ("department", "DEPT_NAME", "Department", ("unit", "ward"))
JOB_TITLE = ("job_title", "JOB_TITLE", "Job Title", ("occupation",))
JOB_FAMILY = ("job_family", "JOB_FAMILY", "Job Family", ("profession",))
CLINICAL = ("clinical_flag", "CLINICAL_FLAG", "Clinical vs Non-Clinical", ("patient-facing",))
STATE = ("state", "STATE", "State")
EMPLOYMENT_TYPE = ("employment_type", "FULL_PART_TIME_DESC", "Employment Type", ("working time",))
FLSA = ("flsa_status", "FLSA_DESC", "FLSA Status", ("overtime eligibility",))
TENURE_BAND = ("tenure_band", "TENURE_BAND", "Tenure Band", ("years with us",))
GENDER = ("gender", "GENDER_DESC", "Gender", ("women and men",))
ETHNICITY = ("ethnicity", "ETHNICITY_DESC", "Ethnicity", ("ethnic group",))

HEADCOUNT_WORKFORCE = MetricView(
    name="mv_headcount_workforce",
    comment="Headcount, tenure and workforce composition of active, terminated and on-leave staff",
    filter="EMPL_STATUS IN ('A', 'T', 'L')",
    dimensions=_dims(
        SERVICE_LINE, DEPARTMENT,
        ("department_id", "DEPTID", "Department ID"),
        JOB_TITLE, JOB_FAMILY, CLINICAL,
        ("location_name", "LOCATION_NAME", "Branch", ("workplace",)),
        ("city", "CITY", "City"),
        STATE, EMPLOYMENT_TYPE, FLSA,
        ("employee_status", "EMPL_STATUS_DESC", "Employee Status", ("employed or left",)),
        TENURE_BAND,
        ("age_band", "AGE_BAND", "Age Band", ("how old",)),
        GENDER, ETHNICITY,
        ("hire_year", "year(HIRE_DT)", "Hire Year", ("joined in",)),
        ("hire_month", "trunc(HIRE_DT, 'MM')", "Hire Month", (), "date"),
    ),
    measures=(
        Measure("headcount", people(ACTIVE), "Active Headcount",
                "Distinct active employees", ("people working now",)),
        Measure("total_employees", people(), "Total Employees",
                "Distinct employees active, terminated or on leave", ("everyone on file",)),
        Measure("terminated_count", people("EMPL_STATUS = 'T'"), "Terminated Employees",
                "Distinct employees who have left", ("people who left",)),
        Measure("on_leave_count", people("EMPL_STATUS = 'L'"), "Employees on Leave",
                "Distinct employees on leave", ("people away",)),
        Measure("avg_tenure_years", mean("TENURE_YEARS", ACTIVE), "Average Tenure Years",
                "Mean years of service of active job rows", ("typical length of service",), format="number"),
        Measure("avg_age", mean("AGE", ACTIVE), "Average Age",
                "Mean age in years of active job rows", ("typical age",), format="number"),
        Measure("clinical_headcount", people(f"{ACTIVE} AND CLINICAL_FLAG = 'Clinical'"), "Clinical Headcount",
                "Distinct active employees in clinical job families", ("care staff",)),
        Measure("clinical_pct", pct(people(f"{ACTIVE} AND CLINICAL_FLAG = 'Clinical'"), people(ACTIVE)), "Clinical Workforce Pct",
                "Share of active employees in clinical job families, 0 to 100", ("share of care staff",), format="percentage"),
        Measure("full_time_pct", pct(people(f"{ACTIVE} AND FULL_PART_TIME = 'F'"), people(ACTIVE)), "Full-Time Pct",
                "Share of active employees who work full time, 0 to 100", ("share working full time",), format="percentage"),
    ),
)

COMPENSATION = MetricView(
    name="mv_compensation",
    comment="Pay of active employees with a recorded annual rate",
    filter="EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL",
    dimensions=_dims(
        SERVICE_LINE, DEPARTMENT, JOB_TITLE, JOB_FAMILY, CLINICAL,
        ("pay_grade", "GRADE", "Pay Grade", ("salary step",)),
        FLSA, GENDER, ETHNICITY, STATE, TENURE_BAND, EMPLOYMENT_TYPE,
    ),
    measures=(
        Measure("avg_annual_salary", mean("ANNUAL_RT"), "Average Annual Salary",
                "Mean annual rate of active job rows", ("typical pay",), format="currency"),
        Measure("median_annual_salary", median("ANNUAL_RT"), "Median Annual Salary",
                "Exact middle annual rate, halfway between two middle ones", ("middle pay",), format="currency", quantile=("ANNUAL_RT", 0.5)),
        Measure("min_salary", "CAST(min(ANNUAL_RT) AS DOUBLE)", "Minimum Salary",
                "Smallest annual rate", ("lowest pay",), format="currency"),
        Measure("max_salary", "CAST(max(ANNUAL_RT) AS DOUBLE)", "Maximum Salary",
                "Greatest annual rate", ("highest pay",), format="currency"),
        Measure("total_salary_cost", total("ANNUAL_RT"), "Total Salary Cost",
                "Sum of the annual rates", ("yearly wage bill",), format="currency"),
        Measure("avg_hourly_rate", mean("HOURLY_RT"), "Average Hourly Rate",
                "Mean hourly rate of the rows that have one", ("typical pay an hour",), format="currency"),
        Measure("employee_count", people(), "Employee Count",
                "Distinct active employees with a recorded annual rate", ("people with pay on file",)),
    ),
)

TRAINING_COMPLIANCE = MetricView(
    name="mv_training_compliance",
    comment="Completion of required training, leavers included",
    # The raw-code test is equivalent (unknown codes pass through the decode
    # unchanged) and lets the filter reach the Parquet scan.
    filter="TRAINING_REASON IN ('REQ', 'Required') AND REQUIREMENT_TYPE = 'Required'",
    dimensions=_dims(
        ("course_title", "COURSE_TITLE", "Course", ("what was taught",)),
        ("completion_status", "COMPLETION_STATUS", "Completion Status"),
        SERVICE_LINE, DEPARTMENT, CLINICAL, JOB_TITLE,
    ),
    measures=(
        Measure("total_assigned", "count(*)", "Total Assigned",
                "Records of required training", ("required sessions",)),
        Measure("completed", f"count_if({DONE})", "Completed",
                "Records of required training that was completed", ("sessions finished",)),
        Measure("not_completed", f"count_if(COMPLETION_STATUS != 'Completed')", "Not Completed",
                "Records with a known status other than Completed", ("sessions not finished",)),
        Measure("compliance_rate", pct(f"count_if({DONE})", "count(*)"), "Compliance Rate",
                "Share of required training that was completed, 0 to 100", ("share finished",), format="percentage"),
        Measure("employees_compliant", people(DONE), "Employees With a Completion",
                "Distinct employees with at least one completion", ("people who finished one",)),
    ),
)

BENEFITS = MetricView(
    name="mv_benefits",
    comment="Elected benefit coverage and employee cost, leavers and history included",
    filter=None,
    dimensions=_dims(
        ("benefit_category", "BENEFIT_CATEGORY", "Benefit Category", ("kind of benefit",)),
        ("benefit_plan", "BENEFIT_PLAN", "Benefit Plan"),
        ("coverage_level", "COVERAGE_LEVEL", "Coverage Level", ("who is covered",)),
        SERVICE_LINE, DEPARTMENT,
    ),
    measures=(
        Measure("enrolled_count", people(), "Enrolled Employees",
                "Distinct employees with elected coverage", ("people covered",)),
        Measure("avg_ee_deduction", mean("DEDUCTION_PER_PERIOD"), "Average Deduction per Period",
                "Mean employee deduction in a pay period", ("typical deduction from a payslip",), format="currency"),
        Measure("avg_annual_ee_cost", mean("ANNUAL_EE_COST"), "Average Annual Employee Cost",
                "Mean employee cost of an election over a year", ("typical yearly cost to a member",), format="currency"),
        Measure("total_annual_ee_cost", total("ANNUAL_EE_COST"), "Total Annual Employee Cost",
                "Employee cost of all elections over a year", ("yearly cost to all members",), format="currency"),
    ),
)

METRIC_VIEWS = {v.name: v for v in (HEADCOUNT_WORKFORCE, COMPENSATION, TRAINING_COMPLIANCE, BENEFITS)}

# Measures of single reports, which the views don't list.
TURNOVER = Measure("turnover_pct", pct(people("EMPL_STATUS = 'T'"), people()), "Turnover Pct",
                   "Share of the people in scope who have left, 0 to 100", ("share who left",), format="percentage")
PEOPLE_NOT_COMPLETED = Measure("people_not_completed", people("COMPLETION_STATUS != 'Completed'"), "Employees With an Open Assignment",
                               "Distinct employees with at least one record not completed", ("people with something to finish",))
