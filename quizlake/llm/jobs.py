"""Jobs over one data folder: each applies one operator to a whole table.

Every job takes a Spark session and the folder of the Parquet tables and
returns a DataFrame with one documented row per document, piece or match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlake.llm import (exact_dedup, licenses, mixing, neighbours, packing, pii, quality, secret_scan, simhash,
                          token_files)
from quizlake.llm.tokens import default_tokenizer
from quizlake.session import new_work_dir
from quizlake.sources.inputs import read_input


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are at most four bits apart."""
    return simhash.near_duplicates(read_input(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and expressions in every document."""
    return licenses.license_notices(read_input(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_input(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mixed(read_input(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secrets(read_input(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return packing.packed(read_input(spark, data_dir, "documents"), default_tokenizer(), with_ids=False).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data(read_input(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model trained on the labelled ones."""
    docs = read_input(spark, data_dir, "documents")
    model = quality.fit(docs, read_input(spark, data_dir, "labels"))
    return quality.scored(docs, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality.KEEP_SCORE).cast("int").alias("predicted"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shard files and read every document's ids back."""
    folder = new_work_dir(spark, "tokens")
    manifest = token_files.write_tokens(read_input(spark, data_dir, "documents"), folder, default_tokenizer())
    return token_files.read_tokens(manifest, folder)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_dedup.exact_duplicates(read_input(spark, data_dir, "documents"))
