"""Packing: no overlap or gap, nothing lost, and as few sequences as the lengths allow."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from platepick.llm.packing import pack, plan_runs, token_pieces


def check_places(rows, capacity):
    by_sequence = {}
    for row in rows:
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_pieces_fill_sequences(spark):
    lengths = [10] * 3 + [7] * 40 + [3] * 40 + [5, 5, 4, 1, 1]
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "item int, length long").repartition(5)
    rows = pack(pieces, 10).collect()
    assert sorted(r.item for r in rows) == list(range(len(lengths)))
    assert check_places(rows, 10) == math.ceil(sum(lengths) / 10)


def test_no_pieces(spark):
    assert pack(spark.createDataFrame([], "item int, length long"), 10).count() == 0


@pytest.mark.parametrize("histogram", [{1: 1}, {6: 5, 4: 7, 10: 2}, {n: 100 - n for n in range(1, 50)}])
def test_plan_covers_every_rank_once(histogram):
    runs = plan_runs(histogram, 50)
    assert {n: int((runs[:, 0] == n).any()) for n in histogram} == dict.fromkeys(histogram, 1)


def test_documents_are_cut_only_at_capacity(spark):
    # Made-up texts: null, empty, short and longer than a sequence.
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "one two"), (3, "one two"), (4, "word " * 50)], "doc_id long, text string")
    pieces = token_pieces(docs, end_id=0, capacity=16)
    rows = pack(pieces.withColumn("crc", F.crc32("ids")), 16).collect()
    lengths = sorted((r.doc_id, r.piece, r.start, r.length) for r in rows)
    assert lengths[:2] == [(1, 0, 0, 1), (2, 0, 0, 1)] and [x for x in lengths if x[0] == 3] == [(3, 0, 0, 3)] * 2
    assert [x[1:] for x in lengths if x[0] == 4] == [(0, 0, 16), (1, 16, 16), (2, 32, 16), (3, 48, 3)]
    assert all(len(r.ids) == 4 * r.length for r in rows)
    check_places(rows, 16)
