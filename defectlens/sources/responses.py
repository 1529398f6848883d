"""Landed API responses: model discovery, record flattening and fetch audits.

A response body is JSON text ``{"Count", "Message", "results": [...]}``. Bodies are
parsed with ``from_json`` against a declared element schema; a body that is not a
JSON object (an HTML error page, cut-off JSON, empty text) yields no records instead
of failing the job.

Scale notes: bodies are parsed where they are scanned (no shuffle of raw bodies),
the discovery list is bounded by makes x years x model names and is broadcast
only after a bounded size check, and the record fan-out is a ``posexplode``
inside the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defectlens.operators.sizing import broadcast_if_small
from defectlens.sources import schemas

_STRICT = {"allowSingleQuotes": "false"}
_END_OF_BODY = ',{"results": "end of body"}]'
_REQUEST_KEYS = ("query_make", "issue_type", "query_year", "query_model")

# Largest discovery list that is shipped to every task instead of shuffled.
DISCOVERY_BROADCAST_ROWS = 1_000_000

MODEL_FIELDS = T.StructType([T.StructField("model", T.StringType(), True)])


def with_parsed_body(responses: DataFrame, element: T.DataType) -> DataFrame:
    """Add ``_results`` (NULL unless the body is a JSON object with a list of
    that name) and ``_readable`` (the body is a JSON object and nothing else).

    The body is parsed as the first element of a list that ends with a marker. Text
    behind the closing brace, which the parser would otherwise ignore, then hides the
    marker or adds an element. List elements are parsed one by one, so one that is no
    object, or lacks a field, costs no other."""
    whole = F.from_json(F.concat(F.lit("["), "body", F.lit(_END_OF_BODY)), "array<struct<results: string>>", _STRICT)
    parsed = responses.withColumn("_parsed", F.when(F.col("body").rlike(r"^\s*\{"), whole))
    ended = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))["results"] == "end of body")
    readable = F.coalesce(ended, F.lit(False))
    listed = F.when(F.get("_parsed", F.lit(0))["results"].startswith("["), F.get("_parsed", F.lit(0))["results"])
    results = F.from_json(listed, "array<string>", _STRICT)
    if isinstance(element, T.StructType):
        results = F.transform(results, lambda x: F.from_json(x, element, _STRICT))
    return parsed.withColumn("_readable", readable).withColumn("_results", F.when(readable, results)).drop("_parsed")


def discover_models(responses: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Distinct model names each discovery response lists, per make, issue
    type and year (only ``years``, when given). Names are compared exactly;
    unreadable bodies list none."""
    found = responses.where(F.col("kind") == "models")
    if years is not None:
        found = found.where(F.col("query_year").isin(list(years)))
    models = with_parsed_body(found, MODEL_FIELDS)
    return (
        models.select(
            "query_make",
            "issue_type",
            "query_year",
            F.explode(F.col("_results.model")).alias("model"),
        )
        .where(F.col("model").isNotNull())
        .distinct()
    )


def keep_discovered(responses: DataFrame, discovered: DataFrame | None = None) -> DataFrame:
    """All columns of the record requests whose model name the same make, issue
    type and year's discovery listed. A left-semi join, with the discovery list
    broadcast when it is within its size bound (so bodies are filtered where
    they are scanned, never shuffled) and shuffled otherwise. ``discovered``
    is ``discover_models(responses)`` when already computed."""
    if discovered is None:
        discovered = discover_models(responses)
    discovered = discovered.withColumnRenamed("model", "query_model")
    records = responses.where(F.col("kind") == "records")
    return records.join(broadcast_if_small(discovered, DISCOVERY_BROADCAST_ROWS), list(_REQUEST_KEYS), "left_semi")


def discovered_record_responses(responses: DataFrame) -> DataFrame:
    """Record requests whose model name was discovered, as landed."""
    return keep_discovered(responses).select(
        "request_id", "query_make", "issue_type", "query_year", "query_model", "status", "body"
    )


def health_metrics() -> list[Column]:
    """Counts over parsed responses: all, failed (status not 200 or none) and
    unreadable (a body that is not a JSON object)."""
    return [
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.when(F.coalesce(F.col("status") != 200, F.lit(True)), 1).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("body").isNotNull() & ~F.col("_readable"), 1).otherwise(0)).alias("unreadable"),
    ]


def flatten_records(
    responses: DataFrame,
    issue_type: str,
    fields: T.StructType,
    health: Observation | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per element of ``results`` of every readable record response of
    the issue type, tagged with its request (and the request's columns ``carry``);
    ``pos`` is the zero-based index.
    ``health``, if given, collects ``health_metrics`` while the rows are
    produced, without a second pass over the bodies."""
    records = responses.where((F.col("kind") == "records") & (F.col("issue_type") == issue_type))
    parsed = with_parsed_body(records, fields)
    if health is not None:
        parsed = parsed.observe(health, *health_metrics())
    exploded = parsed.select(
        "request_id",
        "query_make",
        "query_model",
        "query_year",
        *carry,
        # The plain variant adds a filter on the list's size, which parses every body again.
        F.posexplode_outer(F.col("_results")).alias("pos", "_record"),
    )
    return exploded.where(F.col("pos").isNotNull()).select(
        "request_id",
        "query_make",
        "query_model",
        "query_year",
        F.col("pos").cast("long").alias("pos"),
        *carry,
        *[_field(f.name).alias(f.name) for f in fields.fields],
    )


def _field(name: str) -> Column:
    """A field of a record; an id that is no whole number is NULL."""
    value = F.col(f"_record.{name}")
    return F.when(value.rlike("^-?[0-9]+$"), value.try_cast("long")) if name == "odiNumber" else value


COMPLAINT_RECORD_COLUMNS = (
    "odiNumber",
    "crash",
    "fire",
    "numberOfInjuries",
    "numberOfDeaths",
    "dateOfIncident",
    "dateComplaintFiled",
    "vin",
    "components",
    "summary",
)
RECALL_RECORD_COLUMNS = tuple(schemas.names(schemas.RECALL_FIELDS))
_TAGS = ("request_id", "query_make", "query_model", "query_year", "pos")


def flatten_complaint_records(responses: DataFrame, health: Observation | None = None) -> DataFrame:
    flat = flatten_records(responses, "c", schemas.COMPLAINT_FIELDS, health)
    return flat.select(*_TAGS, *COMPLAINT_RECORD_COLUMNS)


def flatten_recall_records(responses: DataFrame, health: Observation | None = None) -> DataFrame:
    flat = flatten_records(responses, "r", schemas.RECALL_FIELDS, health)
    return flat.select(*_TAGS, *RECALL_RECORD_COLUMNS)


# Any element type is accepted when only the list length is needed.
_ANY_ELEMENT = T.StringType()


def fetch_audit(responses: DataFrame) -> DataFrame:
    """Per record request: status, number of records returned (NULL when the
    body is missing or unreadable) and whether a present body is unreadable."""
    parsed = with_parsed_body(responses.where(F.col("kind") == "records"), _ANY_ELEMENT)
    # size(NULL) is -1 in sessions without ANSI mode, so test for NULL first.
    listed = F.when(F.col("_results").isNull(), F.lit(0)).otherwise(F.size("_results")).cast("long")
    n_records = F.when(F.col("_readable"), listed)
    return parsed.select(
        "request_id",
        "query_make",
        "issue_type",
        "query_year",
        "query_model",
        "status",
        n_records.alias("n_records"),
        (F.col("body").isNotNull() & ~F.col("_readable")).alias("is_corrupt"),
    )


ERROR_TEXT_CHARS = 300


def model_name_audit(responses: DataFrame) -> DataFrame:
    """Per discovery response: status, the sorted distinct model names it listed
    (when it succeeded) and the start of the body when it did not."""
    parsed = with_parsed_body(responses.where(F.col("kind") == "models"), MODEL_FIELDS)
    names = F.coalesce(F.col("_results.model"), F.array().cast("array<string>"))
    listed = F.array_sort(F.array_distinct(F.filter(names, lambda m: m.isNotNull())))
    models = F.when((F.col("status") == 200) & F.col("_readable"), listed)
    failed = F.coalesce(F.col("status") != 200, F.lit(True))
    return parsed.select(
        "request_id",
        "query_make",
        "issue_type",
        "query_year",
        "status",
        F.when(models.isNotNull(), F.size(models)).cast("long").alias("n_models"),
        models.alias("models"),
        F.when(failed, F.substring("body", 1, ERROR_TEXT_CHARS)).alias("error_text"),
    )
