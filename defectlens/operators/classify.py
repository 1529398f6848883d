"""A text classifier with many labels, kept as a table: naive Bayes over distinct words.

The model has one row per word, with what the word adds to the score of each label it was
seen with. Learning and scoring are joins and aggregates, so neither the vocabulary nor the
number of texts has a limit. Every text also has the empty word, whose row holds the labels'
own frequencies; so each text meets every label without a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Times that each word counts as seen with each label before any text is read.
PRIOR_COUNT = 1.0
#: Standard deviations by which a word's labels must differ from those of all words. Others
#: only add noise, which makes a rare label win by chance.
LEAST_DEVIATION = 4.0


def distinct_words(text: Column) -> Column:
    """The distinct runs of letters and digits in a text, in lower case, and the empty word."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.concat(F.array(F.lit("")), words))


def learn_labels(texts: DataFrame, text: str, labels: str) -> DataFrame:
    """The model of ``texts`` with an array of ``labels`` each: word and entries, an array of
    (label, once, per_word). A text counts for all of its labels; without labels, for none.

    Words stay out unless a likelihood-ratio test shows that their labels aren't those of
    words in general."""
    pairs = texts.select(F.explode(labels).alias("label"), distinct_words(F.col(text)).alias("words"))
    counts = pairs.select("label", F.explode("words").alias("word")).groupBy("word", "label").agg(F.count("*").alias("n"))
    is_word = F.col("word") != ""
    totals = counts.groupBy("label").agg(F.sum(F.when(is_word, F.col("n")).otherwise(0)).alias("n_words"))
    size = counts.where(is_word).agg(F.count_distinct("word").alias("n_known"), F.sum("n").alias("n_all"), F.count_distinct("label").alias("n_labels"), F.lit(1).alias("one"))
    every = pairs.agg(F.count("*").alias("n_pairs"), F.lit(1).alias("one"))
    # Two single rows for the labels' totals, which are few.
    totals = totals.withColumn("one", F.lit(1)).join(F.broadcast(size.join(every, "one")), "one").drop("one")
    once = F.when(is_word, F.log1p(F.col("n") / PRIOR_COUNT)).otherwise(F.log(F.col("n") / F.col("n_pairs")))
    unseen = F.log(PRIOR_COUNT / (F.col("n_words") + PRIOR_COUNT * (F.col("n_known") + 1)))
    entry = F.struct("label", once.alias("once"), F.when(is_word, 0.0).otherwise(unseen).alias("per_word"))
    ratio = 2 * (F.sum(F.col("n") * F.log(F.col("n") * F.col("n_all") / F.col("n_words"))) - F.sum("n") * F.log(F.sum("n")))
    chance = F.max("n_labels") - 1
    telling = ratio > chance + LEAST_DEVIATION * F.sqrt(2 * chance)
    words = counts.join(totals, "label").groupBy("word").agg(F.collect_list(entry).alias("entries"), telling.alias("telling"))
    return words.where(~is_word | F.col("telling")).select("word", "entries")


def predict_label(texts: DataFrame, model: DataFrame, key: str, text: str) -> DataFrame:
    """The likeliest label of each text: ``key``, label and confidence (its probability).

    Words that the model doesn't know say nothing; ties go to the label that sorts first. A
    model without labels gives no rows.
    """
    words = texts.select(key, F.explode(distinct_words(F.col(text))).alias("word"))
    known = words.join(model, "word").withColumn("n_known", F.count("*").over(Window.partitionBy(key)) - 1)
    entries = known.select(key, "n_known", F.explode("entries").alias("entry"))
    score = F.sum(F.col("entry.once") + F.col("entry.per_word") * F.col("n_known"))
    # Rounded, so that the order of the additions can't decide between labels.
    scored = entries.groupBy(key, "entry.label").agg(F.round(score, 9).alias("score"))
    ranked = scored.groupBy(key).agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "label"))).alias("labels"))
    best = F.col("labels")[0]
    odds = F.aggregate("labels", F.lit(0.0), lambda total, x: total + F.exp(best["loss"] - x["loss"]))
    return ranked.select(key, best["label"].alias("label"), F.round(1 / odds, 9).alias("confidence"))
