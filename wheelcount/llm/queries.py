"""Ready-to-run jobs of the text operators over a folder of tables.

Each takes (spark, folder) and returns a DataFrame over the whole ``documents``, ``pages`` or
``embeddings`` table of the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, bpe, decontamination, licenses, line_dedup, neighbours, ngram_lm, quality, repeats, sharding, simhash, url_filter

#: Hosts and paths of pages to keep out, with exceptions: (host, path, allowed).
URL_RULES = (
    ("com", "/", True),
    ("example.com", "/en/", False),
    ("www.example.com", "/en/", True),
    ("net", "/es/", False),
    ("net", "/fr/", False),
)
SHARD_BYTES = 8 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id, one in ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """A quality classifier that has seen two thirds of the documents and their labels."""
    return quality.fit_quality(docs.where(~held_out(3, 1)), labels.where(~held_out(3, 1)))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because others have them too, and a digest of what stays."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether the classifier was kept from seeing its label."""
    docs = table(spark, folder, "documents")
    scores = quality.score_quality(docs, quality_model(docs, table(spark, folder, "labels")))
    return scores.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by the rules and by those of pages it is an alias of."""
    pages = table(spark, folder, "pages")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.page_links(pages))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and a digest of the bytes they decode to."""
    return bpe.encode_and_decode(table(spark, folder, "documents").select("doc_id", "text"), rank_file()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses because strings of 200 bytes also stand elsewhere, and a digest of what stays."""
    kept = repeats.remove_repeats(table(spark, folder, "documents"), 200)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match up in each document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(
        table(spark, folder, "documents"),
        os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"),
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rated = alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and where it stands."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or grants."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, so that each shard fits its byte limit."""
    return sharding.assign_shards(table(spark, folder, "documents"), SHARD_BYTES)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = table(spark, folder, "documents")
    model = ngram_lm.train(docs.where(~held_out(7, 2)))
    return ngram_lm.score(docs, model).select(
        "doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
