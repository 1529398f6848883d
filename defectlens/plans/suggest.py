"""Components for complaints that were filed under none, suggested from their narratives.

The ranked risk table leaves out complaints without a known component. Complaints that have
one teach which words go with it.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.functions import UNKNOWN, strip
from defectlens.operators.classify import learn_labels, predict_label

#: One complaint in so many is held out to measure the accuracy.
HELD_OUT = 5

log = logging.getLogger("defectlens.suggest")


def known_components(components: str) -> Column:
    """The distinct component names of a complaint, in upper case, without unknown ones."""
    names = F.transform(F.split(F.coalesce(components, F.lit("")), ","), lambda name: F.upper(strip(name)))
    return F.array_distinct(F.filter(names, lambda name: (name != "") & ~name.contains(UNKNOWN)))


def _told(clean: DataFrame) -> DataFrame:
    return clean.select("odiNumber", "summary", known_components("components").alias("labels"))


def suggest_components(clean: DataFrame) -> DataFrame:
    """One row per complaint without a known component: odiNumber, component, confidence.

    Both are null where the narrative is missing or blank, or no complaint has a component.
    """
    told = _told(clean)
    model = learn_labels(told.where(F.size("labels") > 0), "summary", "labels")
    asked = told.where(F.size("labels") == 0)
    found = predict_label(asked.where(strip("summary") != ""), model, "odiNumber", "summary")
    return asked.select("odiNumber").join(found, "odiNumber", "left").select("odiNumber", F.col("label").alias("component"), "confidence")


def suggestion_accuracy(clean: DataFrame) -> DataFrame:
    """How often a suggestion is one of a complaint's own components, over complaints that
    weren't learnt from, beside how often the most frequent component is: n_held_out,
    accuracy, most_frequent, accuracy_of_most_frequent."""
    told = _told(clean).where(F.size("labels") > 0)
    held_out = F.pmod(F.xxhash64("odiNumber"), F.lit(HELD_OUT)) == 0
    learnt, asked = told.where(~held_out), told.where(held_out & (strip("summary") != ""))
    counts = learnt.select(F.explode("labels").alias("label")).groupBy("label").count()
    most = counts.agg(F.min(F.struct(-F.col("count"), "label"))["label"].alias("most_frequent"), F.lit(1).alias("one"))
    found = predict_label(asked, learn_labels(learnt, "summary", "labels"), "odiNumber", "summary")
    judged = asked.join(found, "odiNumber").withColumn("one", F.lit(1)).join(F.broadcast(most), "one")
    share = lambda name: F.avg(F.array_contains("labels", F.col(name)).cast("double"))
    return judged.groupBy("most_frequent").agg(
        F.count("*").alias("n_held_out"), share("label").alias("accuracy"), share("most_frequent").alias("accuracy_of_most_frequent")
    ).select("n_held_out", "accuracy", "most_frequent", "accuracy_of_most_frequent")


def report_accuracy(accuracy: DataFrame) -> None:
    """Log the accuracy; without complaints to measure it on, say so."""
    for row in accuracy.collect() or ["no held-out complaints"]:
        log.info("suggested components: %s", row)
