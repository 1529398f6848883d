"""Phrases that suddenly turn up in what owners write about a model.

A new defect shows in narratives before any component name covers it. Each pair of
successive words is counted among a model's recent and earlier complaints, and a
likelihood-ratio test tells whether its share has really changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days before the as-of date in which complaints are recent.
RECENT_DAYS = 90
#: Reached by one phrase in a thousand if nothing changed.
LEAST_SCORE = 10.83


def words(text: Column) -> Column:
    """The words of a text in lower case: its longest runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), "")


def phrases(words: Column) -> Column:
    """The distinct pairs of successive words, joined by a space. ``words`` is used several
    times, so pass a column that holds them already."""
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.array_distinct(F.zip_with(F.slice(words, 1, pairs), F.slice(words, 2, pairs), lambda a, b: F.concat_ws(" ", a, b)))


def emerging_phrases(clean: DataFrame, as_of: dt.date, recent_days: int = RECENT_DAYS, least_score: float = LEAST_SCORE) -> DataFrame:
    """model_clean, phrase, n_recent, n_earlier and score of phrases that are more common among
    the complaints of the last ``recent_days`` than among earlier ones. A complaint counts
    once per phrase; later complaints and those without a date or narrative don't count."""
    told = clean.where(F.col("summary").isNotNull() & (F.col("complaint_date") <= F.lit(as_of)))
    is_recent = F.datediff(F.lit(as_of), "complaint_date") < recent_days
    told = told.select("model_clean", is_recent.alias("recent"), "summary").where(F.col("model_clean").isNotNull())
    count = lambda wanted, name: F.count(F.when(wanted, 1)).alias(name)
    both = [count(F.col("recent"), "n_recent"), count(~F.col("recent"), "n_earlier")]
    sizes = told.groupBy("model_clean").agg(*both).toDF("model_clean", "all_recent", "all_earlier")
    split = told.select("model_clean", "recent", words(F.col("summary")).alias("words"))
    paired = split.select("model_clean", "recent", phrases(F.col("words")).alias("phrases"))
    # The plain variant adds a filter on the list's size, which builds every list again.
    each = paired.select("model_clean", "recent", F.explode_outer("phrases").alias("phrase")).where(F.col("phrase").isNotNull())
    found = each.groupBy("model_clean", "phrase").agg(*both)
    counted = found.join(sizes, "model_clean")

    held, every = F.col("n_recent") + F.col("n_earlier"), F.col("all_recent") + F.col("all_earlier")
    score = F.lit(0.0)
    for seen, size in (("n_recent", "all_recent"), ("n_earlier", "all_earlier")):
        for cell, row in ((F.col(seen), held), (F.col(size) - F.col(seen), every - held)):
            score = score + F.when(cell > 0, 2 * cell * F.log(cell * every / (row * F.col(size)))).otherwise(0.0)
    more = F.col("n_recent") * F.col("all_earlier") > F.col("n_earlier") * F.col("all_recent")
    return counted.where(more).select("model_clean", "phrase", "n_recent", "n_earlier", score.alias("score")).where(F.col("score") >= least_score)
