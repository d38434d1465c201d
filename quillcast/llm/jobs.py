"""The text operators applied to the stored tables: each job takes a session and a data folder."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm import personal_data, secret_scan
from quillcast.llm.byte_shards import contiguous_shards, ordered_blocks, with_slots
from quillcast.llm.chat_perspectives import rotate_perspectives
from quillcast.llm.decontamination import find_leaks
from quillcast.llm.divergence import source_divergence
from quillcast.llm.personal_data import find_personal_data
from quillcast.llm.secret_scan import find_secrets
from quillcast.llm.setsketch_dedup import group_by_shingles
from quillcast.llm.simhash_dedup import near_duplicates
from quillcast.llm.source_mixing import interleave_sources
from quillcast.llm.spans import of_kinds, span_text
from quillcast.llm.toxicity import SentenceModel, fit_toxicity, score_toxicity
from quillcast.llm.url_filter import judge_urls
from quillcast.llm.vector_graph import nearest_by_inner_product
from quillcast.sources.tables import read_table

#: Shingle length and largest bit distance of near duplicates.
SHINGLE_WORDS, MAX_BITS = 3, 2
SHARDS = 16
NEAREST = 20
#: Score from which a document counts as toxic.
TOXIC_SCORE = 0.7
#: Verdicts by host and start of path.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def reference_sql(name: str) -> str:
    """DuckDB SQL for what a job returns, over views named like the tables."""
    return resources.files("quillcast.llm").joinpath("sql", f"{name}.sql").read_text()


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash, as hexadecimal digits, and its group of near duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _span_report(doc_id: Column, spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    """Counts of the fixed kinds, a digest of their spans, and all spans as text."""
    return [
        doc_id,
        *[F.size(of_kinds(spans, [k])).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(span_text(of_kinds(spans, kinds)), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    ]


def scan_secrets(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Credentials in every document: counts and places.

    ``tokenizer_dir`` holds the vocabulary file; by default it is the folder in ``TOKENIZER_DIR``.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    return found.select("doc_id", "secrets").select(*_span_report(F.col("doc_id"), F.col("secrets"), secret_scan.FORMS))


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select(*_span_report(F.col("doc_id"), F.col("personal"), personal_data.FORMS))


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth one by id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(vectors, F.col("id") % 20 == 0, NEAREST).withColumnRenamed("id", "vec_id")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mixture that flattens the sources' shares."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return interleave_sources(docs)


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels the model never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fitted_toxicity(spark: SparkSession, data_dir: str, docs: DataFrame) -> SentenceModel:
    """A toxicity model fitted to the labels of ``docs`` that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    return fit_toxicity(docs, labels)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and the number of sentences that offend."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fitted_toxicity(spark, data_dir, docs)).select("doc_id", "toxicity")
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("toxicity.sentences").alias("offending_sentences"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on every page's address."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes in order of ``doc_id``."""
    docs = read_table(spark, data_dir, "documents")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sized = docs.select("doc_id", (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    order = ["doc_id", "size", "text_crc32"]
    placed = with_slots(contiguous_shards(ordered_blocks(sized, order), "size", ["block"], order, SHARDS))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def render_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from each speaker's point of view, with the spans to train on."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how similar they are."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts with nearly the same word shingles, and whether it stays."""
    return group_by_shingles(read_table(spark, data_dir, "documents"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))
