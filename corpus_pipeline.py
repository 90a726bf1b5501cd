"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)`` that works on what the
one before it kept. ``run`` writes every stage's result to the shared folder and
reads it back, so a lost executor never costs a finished stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platepick.llm.common import read_table, written
from platepick.llm.decontamination import benchmark_hits
from platepick.llm.jobs import GOOD_FROM, SEQUENCE_TOKENS
from platepick.llm.near_duplicates import near_duplicate_components
from platepick.llm.packing import pack, token_pieces
from platepick.llm.passage_quality import quality_score, train_quality
from platepick.llm.quality_rules import judge_documents


def told_apart(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that differs in every row, as ids can be missing or repeated, and its name.

    Rows read from files are told apart by file and place in it, which costs no
    copy; others are numbered and written. No other column has that name.
    """
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct(place["file_path"].alias("file"), place["row_index"].alias("index"))), name
    except AnalysisException:
        return written(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def without(docs: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``row`` is the one column of ``rejected``, and without ``row``."""
    return docs.join(written(rejected.toDF(row), "rejected"), row, "left_anti").drop(row)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the passage classifier finds poor.

    Null and empty texts are judged like any other; repeated rows are all kept or all dropped.
    """
    score = quality_score(train_quality(docs, read_table(spark, data_dir, "labels")))
    return docs.where(score(F.col("text").cast("binary")).getField("score") >= GOOD_FROM)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the certified quality rules.

    Null and empty texts have too few words and go; repeated rows are all kept or all dropped.
    """
    docs, row = told_apart(docs)
    labels = docs.select("doc_id", row).join(read_table(spark, data_dir, "labels"), "doc_id").select(F.col(row).alias("doc_id"), "quality")
    return without(docs, row, judge_documents(docs.withColumn("doc_id", F.col(row)), labels).where("not kept").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, if any has an id.

    Texts without words, null ones too, are duplicates of each other.
    """
    docs, row = told_apart(docs)
    ranked = docs.withColumn("doc_id", F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col(row).alias("row")))
    groups = near_duplicate_components(ranked, shingle_words=4, max_bits=4)
    return without(docs, row, groups.where("doc_id.row != component_id.row").select("doc_id.row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; null and empty texts hold none."""
    docs, row = told_apart(docs)
    hits = benchmark_hits(docs.withColumn("doc_id", F.col(row)), read_table(spark, data_dir, "benchmark"))
    return without(docs, row, hits.where("n_hit > 0").select("doc_id"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents with their places in training sequences.

    A null or empty text is one end token; repeated rows are packed each time.
    """
    return pack(token_pieces(docs, end_id=0, capacity=SEQUENCE_TOKENS, remembered=80_000), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
