"""Organisation-specific rules: clinical job families, service lines, pay periods."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from staffline.functions.labels import sql_string

# Job families counted as clinical (patient-facing) staff.
CLINICAL_FAMILIES = ("NRS", "NURS", "NURSING", "THR", "THER", "THERAPY", "AID", "AIDE", "CLIN", "CLINICAL")

# Documented example of department-code ranges and the service line each maps to;
# ranges are inclusive and compare as strings.  Unmatched codes are 'Corporate'.
EXAMPLE_SERVICE_LINE_RANGES = (
    ("100", "199", "Home Health"),
    ("200", "299", "Hospice"),
    ("300", "399", "Pharmacy"),
)


@dataclass(frozen=True)
class Rules:
    """Rules a deployment customises.

    ``service_line_ranges`` holds ``(low, high, label)`` string ranges tried in
    order; with none, every row gets ``service_line_default``.  String
    comparison means '1050' and '15' fall between '100' and '199'.
    """

    clinical_families: tuple[str, ...] = CLINICAL_FAMILIES
    service_line_ranges: tuple[tuple[str, str, str], ...] = ()
    service_line_default: str = "Unassigned"
    pay_periods: int = 26

    def clinical_flag_sql(self, job_family: str) -> str:
        families = ", ".join(sql_string(f) for f in self.clinical_families)
        return f"CASE WHEN {job_family} IN ({families}) THEN 'Clinical' ELSE 'Non-Clinical' END"

    def service_line_sql(self, deptid: str) -> str:
        if not self.service_line_ranges:
            return sql_string(self.service_line_default)
        whens = " ".join(f"WHEN {deptid} BETWEEN {sql_string(lo)} AND {sql_string(hi)} THEN {sql_string(label)}"
                         for lo, hi, label in self.service_line_ranges)
        return f"CASE {whens} ELSE {sql_string(self.service_line_default)} END"

    def clinical_flag(self, job_family: str) -> Column:
        return F.expr(self.clinical_flag_sql(f"`{job_family}`"))

    def service_line(self, deptid: str) -> Column:
        return F.expr(self.service_line_sql(f"`{deptid}`"))


DEFAULT_RULES = Rules()
SERVICE_LINE_EXAMPLE_RULES = Rules(service_line_ranges=EXAMPLE_SERVICE_LINE_RANGES, service_line_default="Corporate")
