"""Values that cleaning replaces because it can't read them.

Cleaning turns an unreadable flag into false, an unreadable count into 0 and an unreadable
date into NULL. Each such value is listed with its record, so that it can be mended.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions import DAY_FIRST, MONTH_FIRST, is_count, is_flag, parse_date, strip
from defectlens.plans.complaints import unique_complaints
from defectlens.plans.recalls import unique_recalls

COMPLAINT_CHECKS = {
    **{name: is_flag for name in ("crash", "fire")},
    **{name: is_count for name in ("numberOfInjuries", "numberOfDeaths")},
    **{name: lambda c: parse_date(c, MONTH_FIRST).isNotNull() for name in ("dateOfIncident", "dateComplaintFiled")},
}
RECALL_CHECKS = {"ReportReceivedDate": lambda c: parse_date(c, DAY_FIRST).isNotNull()}


def unreadable(records: DataFrame, table_name: str, key: str, checks: Mapping[str, object]) -> DataFrame:
    """One row per value that isn't blank and fails the check of its column: table_name,
    record_id, field, value. All columns are looked at in one pass."""

    def judged(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.when((strip(value) != "") & ~checks[name](value), F.struct(F.lit(name).alias("field"), value.alias("value")))

    found = records.select(F.col(key).cast("string").alias("record_id"), F.explode(F.array_compact(F.array(*map(judged, checks)))).alias("found"))
    return found.select(F.lit(table_name).alias("table_name"), "record_id", "found.field", "found.value")


def unreadable_values(complaint_records: DataFrame, recall_records: DataFrame) -> DataFrame:
    """The unreadable values of the complaints and recalls that cleaning keeps."""
    complaints = unreadable(unique_complaints(complaint_records), "complaint_records", "odiNumber", COMPLAINT_CHECKS)
    return complaints.union(unreadable(unique_recalls(recall_records), "recall_records", "NHTSACampaignNumber", RECALL_CHECKS))
