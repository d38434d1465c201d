"""From crawled documents to training shards: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.llm.byte_shards import contiguous_shards
from quillcast.llm.decontamination import find_leaks
from quillcast.llm.jobs import MAX_BITS, SHARDS, SHINGLE_WORDS, TOXIC_SCORE, fitted_toxicity
from quillcast.llm.simhash_dedup import one_of_each_group
from quillcast.llm.source_mixing import in_mixture_order, interleave_sources
from quillcast.llm.storage import stored
from quillcast.llm.toxicity import score_toxicity
from quillcast.sources.tables import read_table

#: Rows of a file that are added up at once when shards are cut.
FILE_BLOCK_ROWS = 16_384


def _whole_rows(docs: DataFrame, *read: str) -> DataFrame:
    """The columns an operator reads, and each row as a whole in ``row``, whatever its columns are called."""
    return docs.select(*read, F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that the model, fitted to the labels in ``data_dir``, calls toxic."""
    scored = score_toxicity(_whole_rows(docs, "text"), fitted_toxicity(spark, data_dir, docs))
    return scored.where(F.col("toxicity.score") < TOXIC_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each_group(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that hold a benchmark item, in whole or nearly."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Puts all documents in an order in which every stretch has the sources' target shares."""
    return in_mixture_order(interleave_sources(_whole_rows(docs, "doc_id", "source"))).select("row.*")


def cut_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``shard`` and ``position``: runs of the mixture, in file order, of nearly equal bytes."""
    file = F.col("_metadata.file_name")
    row = F.col("_metadata.row_index")
    ordered = docs.select(
        "*",
        file.alias("_file"),
        F.floor(row / FILE_BLOCK_ROWS).alias("_part"),
        row.alias("_row"),
        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("_size"),
    )
    placed = contiguous_shards(ordered, "_size", ["_file", "_part"], ["_row"], SHARDS)
    return placed.drop("_file", "_part", "_row", "_size")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each to the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
