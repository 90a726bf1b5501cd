"""Entry points of the text operators: functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platepick.llm.common import read_table, written
from platepick.llm.decontamination import benchmark_hits
from platepick.llm.html_text import extract_main_text
from platepick.llm.infilling import infilling_texts, restored_text
from platepick.llm.near_duplicates import near_duplicate_components
from platepick.llm.packing import pack, token_pieces
from platepick.llm.passage_quality import score_quality, train_quality
from platepick.llm.personal_data import KINDS, find_personal_data, span_list
from platepick.llm.quality_rules import judge_documents
from platepick.llm.token_files import read_token_files, write_token_files
from platepick.llm.toxicity import score_toxicity, train_toxicity
from platepick.llm.url_models import judge_urls
from platepick.llm.vector_codes import compress_vectors
from platepick.session import scratch_path

TOXIC_FROM, GOOD_FROM = 0.3, 0.7
SEQUENCE_TOKENS = 2048
ALLOWED_SITES = ("org/", "com/fr/")
BLOCKED_SITES = ("example.org/es/", "example.org/en/1", "com/de/")


def held_out() -> Column:
    """Whether a document is kept out of training: a quarter of them, by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of those not held out."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs, train_quality(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"), "passage")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, data_dir, "pages"), ALLOWED_SITES, BLOCKED_SITES)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and list what each holds."""
    folder = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), end_id=0, capacity=SEQUENCE_TOKENS)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it is in."""
    groups = near_duplicate_components(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code of every vector with its error, and that of all vectors with its label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"))
    coded = written(coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.values())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data, with the number of plainly written finds of each kind."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])

    def count_of(kind: str) -> Column:
        return F.size(F.filter(kinds, lambda found: found == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count_of, KINDS), F.sha2(span_list(plain).cast("binary"), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text rebuilt from it."""
    texts = infilling_texts(read_table(spark, data_dir, "documents"))
    restored = restored_text(F.col("output"), F.col("form"))
    return texts.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
