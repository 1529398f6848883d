"""From landed API responses to the unique raw complaint and recall tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from defectlens.operators.dedup import dedup_first
from defectlens.operators.reshape import conformed, union_batches
from defectlens.plans.complaints import FETCH_ORDER
from defectlens.sources import responses as api
from defectlens.sources import schemas

# Fetch order of records inside landed responses: year, requested model name by
# code point, position in the response, make, then request.
INGEST_ORDER = ("query_year", "query_model", "pos", "query_make", "request_id")

log = logging.getLogger("defectlens.ingest")


def ingest_complaints(
    responses: DataFrame, health: Observation | None = None, discovered: DataFrame | None = None
) -> DataFrame:
    """Unique raw complaints: discovered requests only, records flattened, the
    first fetched copy of each ``odiNumber`` kept (records lacking an id count
    as one id). Failed requests and unreadable bodies contribute nothing; they
    are counted into ``health`` when given. ``discovered`` reuses an already
    computed discovery list."""
    flat = api.flatten_complaint_records(api.keep_discovered(responses, discovered), health)
    unique = dedup_first(flat, ["odiNumber"], INGEST_ORDER)
    return unique.select("odiNumber", *[c for c in flat.columns if c not in ("request_id", "odiNumber")])


def ingest_recalls(
    responses: DataFrame, health: Observation | None = None, discovered: DataFrame | None = None
) -> DataFrame:
    """Unique raw recalls: the first fetched copy of each campaign number
    (exact text), so a campaign listed under several models is credited to the
    first only. Bad responses are counted into ``health`` when given."""
    flat = api.flatten_recall_records(api.keep_discovered(responses, discovered), health)
    unique = dedup_first(flat, ["NHTSACampaignNumber"], INGEST_ORDER)
    return unique.select(
        "NHTSACampaignNumber", *[c for c in flat.columns if c not in ("request_id", "NHTSACampaignNumber")]
    )


def complaints_of_responses(responses: DataFrame) -> DataFrame:
    """Every complaint record of discovered requests as a landing of its own, in the columns
    of landed complaint records as far as responses have them, and ``request_id``."""
    return api.flatten_records(api.keep_discovered(responses), "c", schemas.COMPLAINT_FIELDS, carry=["fetched_at"])


def ingest_landings(*landings: DataFrame) -> DataFrame:
    """Unique raw complaints of any number of landings, each with its own columns.

    Columns are matched by name; what a landing lacks is NULL in its rows. The first copy in
    fetch order is kept whole, with equal ones by the order of the landings, then by request.
    Records without an id count as one id."""
    numbered = [landing.withColumn("_landing", F.lit(k)) for k, landing in enumerate(landings)]
    columns = T.StructType([*schemas.COMPLAINT_RECORDS.fields, T.StructField("request_id", T.LongType())])
    every = union_batches(landings[0].sparkSession.createDataFrame([], columns), *numbered)
    unique = dedup_first(every, ["odiNumber"], (*FETCH_ORDER, "_landing", "request_id"))
    return conformed(unique, schemas.COMPLAINT_RECORDS)


def report_health(feed: str, health: Observation) -> dict:
    """Log the counts of discovered record responses an ingest read, failed
    and could not parse; returns them."""
    counts = {k: int(v or 0) for k, v in health.get.items()}
    level = logging.WARNING if counts.get("failed") or counts.get("unreadable") else logging.INFO
    log.log(level, "%s responses: %s", feed, counts)
    return counts
