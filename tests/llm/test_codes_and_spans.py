"""Vector codes, infilling texts and personal data against plain versions of them, on odd rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from platepick.llm.infilling import infilling_texts, restored_text
from platepick.llm.personal_data import KINDS, default_judge, find_personal_data, labelled_spans, redacted_text
from platepick.llm.personal_lines import labelled_lines
from platepick.llm.vector_codes import compress_vectors

# Made-up texts.
TEXTS = [None, "", "a", "one two three", "naïve 中文 café\n\n  x1y2", "<P> in the text", "ends with <", "P>M> <S", "word " * 3000, "…" * 50, "one two three"]


@pytest.mark.parametrize("blocks", [8192, 7])
def test_vector_codes_match_plain_rounds(spark, monkeypatch, blocks):
    monkeypatch.setattr("platepick.llm.vector_codes.BLOCK_ROWS", blocks)
    random = np.random.default_rng(3)
    vectors = random.normal(0, 0.2, (90, 8)).astype(np.float32)
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist(), i % 3 if i % 5 else None, "x") for i, v in enumerate(vectors)]
    odd = [(100, None, 1, "x"), (101, [None] * 8, 1, "x"), (102, [float("nan")] * 8, 1, "x"), (103, [float("inf")] * 8, 1, "x"), (104, [0.5], 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    coded, books = compress_vectors(table, entries=16)

    numbers = np.floor(vectors.astype(float) * 1024).astype(int).reshape(90, 4, 2)
    entries = numbers[:16].transpose(1, 0, 2).copy()
    for step in range(5):
        distance = ((numbers[:, :, None] - entries) ** 2).sum(axis=3)
        best = distance.argmin(axis=2)
        for part in range(4 if step < 4 else 0):
            for entry in set(best[:, part].tolist()):
                members = numbers[best[:, part] == entry, part]
                entries[part, entry] = members.sum(axis=0) // len(members)
    assert books.values() == entries.ravel().tolist()
    got = {r.vec_id: (bytes(r.code), r.error, r.label) for r in coded.collect()}
    assert got == {i: (bytes(best[i].tolist()), int(distance[i].min(axis=1).sum()), rows[i][2]) for i in range(90)}


def test_few_repeated_and_huge_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    coded, books = compress_vectors(spark.createDataFrame([(1, [1e30] * 4), (1, [0.0] * 4), (None, [0.001] * 4)], schema))
    assert sorted(r.error for r in coded.collect()) == [0, 0, 0] and len(books.parts[0]) == 3
    coded, books = compress_vectors(spark.createDataFrame([(1, None)], schema))
    assert (coded.count(), books.values()) == (0, [])


def infilled(doc_id, text):
    """The same text, put together from its units."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    parts = (f"<S>{suffix}<P>{prefix}", "spm") if h[3] % 100 < 20 else (f"<P>{prefix}<S>{suffix}", "psm")
    return len(units), parts[1], len(prefix), len(middle), f"{parts[0]}<M>{middle}"


def test_infilling_texts_match_joined_parts_and_are_restored(spark):
    rows = [(i * 11 + j, text, "x") for i, text in enumerate(TEXTS) for j in range(9)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    made = infilling_texts(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    got = made.withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert sorted(map(repr, ((r.doc_id, tuple(r)[1:6], r.restored) for r in got))) == sorted(
        map(repr, ((i, infilled(i, text or ""), text or "") for i, text, _ in rows)))
    assert infilling_texts(made.select("doc_id", F.col("output").alias("text")).where("false")).count() == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain(text):
    """Plain spans by the patterns as they are usually written."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", match[0])]
            total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and total % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                yield match.start(), match.end(), kind


def test_plain_spans_match_the_usual_patterns(spark):
    # Made-up data: random strings of the characters that matter, and some whole finds.
    random = np.random.default_rng(11)
    alphabet = ["a", "b.c", "@", "@x.y", ".", "-", " ", "4", "12", "255", "1.2.3.4", "4111 1111-11111111", "+1 (", ")", "_", "%", "é", "\n", "300.1", "+49 30 1234567"]
    texts = [None, "", *("".join(random.choice(alphabet, random.integers(1, 40))) for _ in range(1500)), "1" * 50_000, "a" * 50_000 + "@", "1 " * 30_000]
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id int, text string, spans int")
    for row in find_personal_data(docs).collect():
        text = texts[row.doc_id] or ""
        got = [(s.start, s.end, s.kind) for s in row.spans if s.plain]
        if len(text) < 1000:
            assert got == sorted(plain(text), key=lambda s: (s[0], s[1], KINDS.index(s[2]))), text
        taken = [s for s in row.spans if not s.plain]
        assert all(a is b or a.end <= b.start or b.end <= a.start for a in taken for b in row.spans)


def test_other_spellings_are_found_and_other_numbers_left_alone():
    judge = default_judge()
    features, kinds, truth = labelled_spans(labelled_lines(2000, seed=99))
    chosen = judge.scores(features.tolist(), kinds) > 0
    assert chosen[truth].mean() > 0.95 and truth[chosen].mean() > 0.97


def test_redaction(spark):
    # Made-up personal data.
    rows = [("Write to jo@example.org or jo (at) example.org, phone: (555) 010-0199.",), ("Order 5550100199 of 2020-01-02",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "text string").coalesce(1).select(redacted_text()(F.col("text"))).collect()]
    assert got == ["Write to <email> or <email>, phone: <phone>.", "Order 5550100199 of 2020-01-02", "", None]
