"""Declared schemas of the landed tables and of the tables this library builds.

Dirty fields are declared as text and converted once, in ``defectlens.functions``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _D, _B, _TS = T.StringType(), T.LongType(), T.DateType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCT = _struct(("type", _S), ("productYear", _S), ("productMake", _S), ("productModel", _S))

# One row per complaint record as listed in one request's response.
COMPLAINT_RECORDS = _struct(
    ("odiNumber", _L),
    ("query_make", _S),
    ("query_model", _S),
    ("query_year", _L),
    ("pos", _L),
    ("fetched_at", _TS),
    ("manufacturer", _S),
    ("crash", _S),
    ("fire", _S),
    ("numberOfInjuries", _S),
    ("numberOfDeaths", _S),
    ("dateOfIncident", _S),
    ("dateComplaintFiled", _S),
    ("vin", _S),
    ("components", _S),
    ("summary", _S),
    ("products", T.ArrayType(PRODUCT)),
)

# One row per recall campaign as listed in one request's response.
RECALL_RECORDS = _struct(
    ("NHTSACampaignNumber", _S),
    ("query_make", _S),
    ("query_model", _S),
    ("query_year", _L),
    ("pos", _L),
    ("fetched_at", _TS),
    ("Manufacturer", _S),
    ("ReportReceivedDate", _S),
    ("Component", _S),
    ("Summary", _S),
    ("Consequence", _S),
    ("Remedy", _S),
    ("Notes", _S),
    ("parkIt", _B),
    ("parkOutSide", _B),
    ("overTheAirUpdate", _B),
)

# One row per request made to the feed, with the raw response body.
API_RESPONSES = _struct(
    ("request_id", _L),
    ("query_make", _S),
    ("kind", _S),
    ("issue_type", _S),
    ("query_year", _L),
    ("query_model", _S),
    ("status", _L),
    ("body", _S),
    ("fetched_at", _TS),
)

# Where each complaint was filed from.
COMPLAINT_PLACES = _struct(("odiNumber", _L), ("city", _S), ("state", _S))

# Payments on losses reported with complaints, in cents.
LOSS_RECORDS = _struct(("loss_id", _L), ("odiNumber", _L), ("loss_type", _S), ("paid_on", _D), ("amount", _L))

LANDED = {
    "complaint_places": COMPLAINT_PLACES,
    "complaint_records": COMPLAINT_RECORDS,
    "recall_records": RECALL_RECORDS,
    "api_responses": API_RESPONSES,
    "loss_records": LOSS_RECORDS,
}

# Fields of one complaint object in a records response. All are read as text so
# that JSON numbers and booleans keep a text form and no value spoils its record.
COMPLAINT_FIELDS = _struct(
    ("odiNumber", _S),
    ("manufacturer", _S),
    ("crash", _S),
    ("fire", _S),
    ("numberOfInjuries", _S),
    ("numberOfDeaths", _S),
    ("dateOfIncident", _S),
    ("dateComplaintFiled", _S),
    ("vin", _S),
    ("components", _S),
    ("summary", _S),
)

RECALL_FIELDS = _struct(
    ("NHTSACampaignNumber", _S),
    ("Manufacturer", _S),
    ("ReportReceivedDate", _S),
    ("Component", _S),
    ("Summary", _S),
    ("Consequence", _S),
    ("Remedy", _S),
)

# Derived tables.
COMPLAINTS_CLEAN = _struct(
    ("odiNumber", _L),
    ("model_clean", _S),
    ("query_year", _L),
    ("incident_date", _D),
    ("complaint_date", _D),
    ("is_crash", _B),
    ("is_fire", _B),
    ("injuries", _L),
    ("deaths", _L),
    ("components", _S),
    ("summary", _S),
)

COMPLAINTS_BY_COMPONENT = _struct(
    ("odiNumber", _L),
    ("model_clean", _S),
    ("query_year", _L),
    ("complaint_date", _D),
    ("is_crash", _B),
    ("is_fire", _B),
    ("injuries", _L),
    ("deaths", _L),
    ("component", _S),
)

RECALLS_CLEAN = _struct(
    ("NHTSACampaignNumber", _S),
    ("model_clean", _S),
    ("query_year", _L),
    ("recall_date", _D),
    ("component_main", _S),
    ("Component", _S),
    ("Summary", _S),
    ("Consequence", _S),
    ("Remedy", _S),
)

RECALL_LAG = _struct(
    ("campaign", _S),
    ("model", _S),
    ("component", _S),
    ("first_complaint_date", _D),
    ("recall_date", _D),
    ("lag_days", _L),
    ("n_prior_complaints", _L),
)

RISK_BY_COMPONENT = _struct(
    ("model_clean", _S),
    ("component", _S),
    ("frequency", _L),
    ("risk_score", _L),
    ("avg_severity", T.DoubleType()),
)

RECALL_LAG_BY_MODEL = _struct(
    ("model", _S),
    ("n_recalls", _L),
    ("avg_lag_days", T.DoubleType()),
    ("max_lag_days", _L),
)


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
