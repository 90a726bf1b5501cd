"""The stages judge every row by itself, with a missing or repeated id too."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, apply_quality_rules, drop_contaminated, drop_near_duplicates

# Made-up texts.
FIRST, SECOND, THIRD = (" ".join(f"{name}{i * 7919 % 997}" for i in range(120)) for name in ("ab", "cd", "ef"))


@pytest.mark.parametrize("from_files", [True, False])
def test_rows_without_an_id_of_their_own(spark, tmp_path, from_files):
    spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(THIRD.split()[20:50]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def kept(stage, rows):
        docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, lang string, row string").repartition(3)
        if from_files:
            docs.write.parquet(str(tmp_path / stage.__name__))
            docs = spark.read.parquet(str(tmp_path / stage.__name__))
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        assert {r.row for r in result.collect()} == {"own"}
        return sorted(((r.doc_id, r.text) for r in result.collect()), key=str)

    assert kept(apply_quality_rules, [(None, "short", "en"), (None, FIRST, "en"), (1, "short", "en"), (1, SECOND, None)]) == [
        (1, SECOND), (None, FIRST)]
    assert kept(drop_near_duplicates, [(4, FIRST, "en"), (4, FIRST, "en"), (7, FIRST, "en"), (None, FIRST, "en"), (None, SECOND, "en"),
                                       (None, SECOND, "en"), (4, THIRD, "en")]) == [(4, FIRST), (4, THIRD), (None, SECOND)]
    assert kept(drop_contaminated, [(None, THIRD, "en"), (2, THIRD, "en"), (2, FIRST, "en"), (None, SECOND, "en")]) == [
        (2, FIRST), (None, SECOND)]


def test_all_stages_from_documents_to_sequences(spark, tmp_path):
    # Made-up texts: poor ones are tables of bars; one holds a benchmark passage, some are copies.
    def text(i):
        return (" | " if i % 4 == 0 else " ").join("".join(Random(100 * i + k).choices("abcdefghijklmnop", k=6)) for k in range(90))

    rows = [(i, text(i), "en", "own") for i in range(300)] + [(300 + i, text(1), "en", "own") for i in range(4)]
    rows += [(400, None, None, "own"), (None, "", "en", "own"), (401, f"{text(2)} {THIRD}", "en", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("a", THIRD)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    pieces = Counter(r.doc_id for r in packed.select("doc_id").collect())
    assert set(pieces) <= {i for i in range(300) if i % 4} and len(pieces) > 200 and pieces[1] == 1
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.expr("offset + length")).alias("end")).where("n != end or n > 2048").count() == 0

    (tmp_path / "none").mkdir()
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).where("false").write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
    assert [name for name, _ in STAGES][0] == "quality classifier"
