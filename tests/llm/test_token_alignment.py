"""Aligned tokens against a plain reading of both tokenizers' output."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from defectlens.llm import queries, token_alignment
from defectlens.llm.storage import shared_folder

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in queries.ALIGNED]
ODD = ["  two  spaces \n newline\n\n  x ", "ends \n", " lead", "a▁b", "<s> </s> <|endoftext|> <0x41>", "tab\t x \r\n y", "é🙂漢字 \x00 \x1c x", "don't 's 12 ab12!!", " ", "\n"]


@pytest.fixture(scope="module")
def cut():
    """For a text, the (start, end, id) of the tokens of A and of B over a space and the text."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    with open(FILES[0], encoding="utf-8") as file:
        tokens = token_alignment.byte_level_tokens(file.read()), token_alignment.piece_tokens(b)

    def spans(text):
        found = []
        for names, ids in zip(tokens, (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)), strict=True):
            if b"".join(names[i] for i in ids) != f" {text}".encode() or not text:
                return [], []
            ends = np.cumsum([len(names[i]) for i in ids]).tolist()
            found.append(list(zip([0, *ends], ends, ids, strict=False)))
        return found

    return spans


def groups(a, b) -> list[tuple[list[int], list[int]]]:
    common = sorted({x[1] for x in a} & {x[1] for x in b})
    return [tuple([x[2] for x in side if begin < x[1] <= end] for side in (a, b)) for begin, end in zip([0, *common], common, strict=False)]


def test_alignment_equals_a_plain_one(documents, rows, nothing, spark, cut):
    short = [(x[0], x[1]) for x in rows if len(x[1] or "") < 5000]
    texts = sorted(set(short), key=str) + [(900 + i, x) for i, x in enumerate(ODD)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    aligned = token_alignment.align_tokens(frame, *FILES)
    expected = []
    for doc_id, text in texts:
        a, b = cut(text or "")
        told = ";".join("|".join(",".join(map(str, side)) for side in x) for x in groups(a, b))
        expected.append((doc_id, len(a), len(b), len(groups(a, b)), told, sorted(x[2] << 32 | y[2] for x in a for y in b if x[1] == y[1])))
    got = [(*tuple(r)[:5], sorted(r.links)) for r in aligned.collect()]
    assert sorted(got) == sorted(expected)
    assert dict((x[0], x[1]) for x in expected)[903] == 0  # B writes spaces as the character in this text

    counts = Counter(x for row in expected for x in row[5])
    best = {}
    for link, n in counts.items():
        best[link & 0xFFFFFFFF] = max(n, best.get(link & 0xFFFFFFFF, 0))
    judged = token_alignment.link_strength(aligned, token_alignment.link_counts(aligned)).collect()
    want = [(x[0], len(x[5]), sum(counts[y] == best[y & 0xFFFFFFFF] for y in x[5]), sum(counts[y] for y in x[5])) for x in expected]
    assert sorted((r.doc_id, r.n_links, r.n_best, r.count_sum) for r in judged) == sorted(want)

    none = token_alignment.align_tokens(nothing, *FILES)
    assert token_alignment.link_strength(none, token_alignment.link_counts(none)).count() == 0
    # Very long texts, and columns named like others of the operator.
    long = {r.doc_id: r for r in token_alignment.align_tokens(documents, *FILES).where("doc_id >= 300 and doc_id < 302").collect()}
    assert long[300].n_groups >= 60_000 and long[301].n_a > 0


@pytest.mark.parametrize("kind", ["byte", "group"])
def test_other_links(spark, cut, kind):
    texts = [(0, "unbelievable tokenizations, naïvely done"), (1, "x"), (2, None)]
    got = {r.doc_id: sorted(r.links) for r in token_alignment.align_tokens(spark.createDataFrame(texts, "doc_id long, text string"), *FILES, kind).collect()}
    for doc_id, text in texts:
        a, b = cut(text or "")
        links = [x[2] << 32 | y[2] for x in a for y in b if max(x[0], y[0]) < min(x[1], y[1])]
        shared = [x << 32 | y for one, other in groups(a, b) for x in one for y in other]
        assert got[doc_id] == sorted(links if kind == "byte" else shared)


def test_product_equals_a_dense_one():
    random = np.random.default_rng(1)
    left, right = random.integers(0, 2, (2, 7, 30))
    rows = [token_alignment.Rows(np.append(0, np.cumsum(x.sum(1))), np.nonzero(x)[1]) for x in (left, right)]
    row, column, value = token_alignment.product(rows[0], rows[1].transposed(30))
    dense = np.zeros((7, 7), int)
    dense[row, column] = value
    assert (dense == left @ right.T).all()


def test_query_digests_the_groups(spark, rows):
    folder = shared_folder(spark)
    spark.createDataFrame([x[:2] for x in rows[:6]] + [rows[0][:2], (7, None)], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = queries.aligned_tokens(spark, folder).collect()
    assert len(found) == 8
    got = {r.doc_id: r for r in found}
    assert found.count(got[0]) == 2
    assert len(got[0].groups_sha256) == 64 and got[7].groups_sha256 == "" and got[7].count_sum == 0
    assert got[0].n_links == got[0].n_groups
