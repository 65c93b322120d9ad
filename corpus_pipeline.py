"""Turn raw documents into tokens for training: good, deduplicated and free of benchmark text.

    python corpus_pipeline.py TABLES OUTPUT

reads ``documents``, ``labels`` and ``benchmark`` below TABLES and writes the tokenised documents
to OUTPUT. TOKENIZER_DIR names the folder of the vocabulary.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wheelcount.llm import bpe, decontamination, line_dedup, quality, simhash
from wheelcount.llm.common import save_table
from wheelcount.llm.queries import quality_model, rank_file, table
from wheelcount.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality_model(docs, table(spark, folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand in three documents or more from all but one of them."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep exactly one row of each group of near duplicates: that of the smallest doc_id.

    Of rows that repeat this doc_id, one stays. A row with a null doc_id stays only if its group has no other
    doc_id, and then one such row does.
    """
    # Saved with the rows, a number names the same row in every later job.
    rows = save_table(docs.withColumn("saved_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.simhash_groups(rows.select(F.col("saved_row").alias("doc_id"), "text"))
    members = rows.select("saved_row", "doc_id").join(groups.select(F.col("doc_id").alias("saved_row"), "component_id"), "saved_row")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "saved_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first.saved_row")
    copies = members.join(kept, "saved_row", "left_anti").select("saved_row")
    return rows.join(copies, "saved_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.drop_leaking(docs, table(spark, folder, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; ``token_ids`` are little-endian unsigned 32-bit integers."""
    encoded = bpe.encode(docs, rank_file()).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the table that the one before it wrote."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
