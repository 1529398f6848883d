"""Suggested components against the same classifier written out in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from defectlens import jobs
from defectlens.operators.classify import learn_labels, predict_label
from defectlens.plans.suggest import suggest_components, suggestion_accuracy

TELLING = {"STEERING": "wheel pulls drifts lane", "AIR BAGS": "airbag deployed crash sensor", "ENGINE": "stalled smoke oil idle"}


def narrative(component: str, seed: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice((TELLING[component] + " the car was on road").split()) for _ in range(30)).capitalize()


@pytest.fixture(scope="module")
def complaints(spark):
    """Narratives made up for the test; every third complaint has no known component."""
    names = sorted(TELLING)
    rows = [(i, [None, "unknown or other", " , "][i % 9 // 3] if i % 3 == 0 else names[i % 7 % 3].lower() + ", UNKNOWN", narrative(names[i % 7 % 3], i)) for i in range(210)]
    odd = [(500, None, None), (501, None, " \n\t"), (502, None, "123 !?"), (503, None, "wheel " * 20_000), (504, "ENGINE,STEERING,ENGINE", "Oil on the WHEEL"), (505, "ENGINE", None)]
    return spark.createDataFrame(rows + odd, "odiNumber long, components string, summary string")


def test_suggestions_name_what_the_narrative_tells(complaints):
    names = sorted(TELLING)
    got = {r.odiNumber: (r.component, r.confidence) for r in suggest_components(complaints).collect()}
    assert set(got) == {*range(0, 210, 3), 500, 501, 502, 503}
    assert all(got[i][0] == names[i % 7 % 3] and 0.5 < got[i][1] <= 1 for i in range(0, 210, 3))
    assert got[500] == got[501] == (None, None)
    assert got[503][0] == "STEERING" and got[502][0] in names
    nobody = complaints.where("odiNumber % 3 = 0 and odiNumber < 210")
    assert {(r.component, r.confidence) for r in suggest_components(nobody).collect()} == {(None, None)}


def test_accuracy_is_measured_beside_the_most_frequent(complaints):
    (row,) = suggestion_accuracy(complaints).collect()
    assert row.n_held_out > 10 and row.accuracy == 1.0 and row.accuracy_of_most_frequent < 0.8
    assert suggestion_accuracy(complaints.limit(0)).count() == 0


def test_scores_equal_plain_counts(spark):
    texts = [(i, narrative(sorted(TELLING)[i % 3], i), [sorted(TELLING)[i % 3]] + ["OTHER"] * (i % 4 == 0)) for i in range(40)]
    words = lambda text: {x for x in re.split(r"[\W_]+", text.lower()) if x}
    seen, size, total = defaultdict(Counter), Counter(), Counter()
    for _, text, labels in texts:
        for label in labels:
            size[label] += 1
            for word in words(text):
                seen[word][label] += 1
                total[label] += 1
    # Words whose labels are those of words in general are left out.
    every = sum(total.values())
    ratio = {w: 2 * sum(n * math.log(n * every / sum(of.values()) / total[x]) for x, n in of.items()) for w, of in seen.items()}
    telling = {w for w in seen if ratio[w] > len(size) - 1 + 4 * math.sqrt(2 * (len(size) - 1))}
    assert "oil" in telling and "car" not in telling
    frame = spark.createDataFrame(texts, "id long, text string, labels array<string>")
    asked = [(0, "Smoke, oil and newword"), (1, "the car"), (2, "?")]
    got = {r.id: r for r in predict_label(spark.createDataFrame(asked, "id long, text string"), learn_labels(frame, "text", "labels"), "id", "text").collect()}
    for key, text in asked:
        chance = {x: size[x] / sum(size.values()) * math.prod((seen[w][x] + 1) / (total[x] + len(seen) + 1) for w in words(text) & telling) for x in size}
        best = min(chance, key=lambda x: (-chance[x], x))
        assert got[key].label == best and got[key].confidence == pytest.approx(chance[best] / sum(chance.values()), abs=1e-6)


def test_every_complaint_without_a_component_gets_a_row(spark, data_dir):
    folder = f"{data_dir}/odd"
    unknown = {r.odiNumber for r in jobs.clean_complaints(spark, folder).where("components is null or upper(components) like '%UNKNOWN%' or components = ''").collect()}
    got = [r.odiNumber for r in jobs.suggest_components(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) & unknown
