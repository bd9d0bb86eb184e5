"""From raw documents to packed training sequences.

Each stage works on what the one before kept, written as Parquet in between:
junk goes, one document of each near-duplicate group stays, documents that hold
benchmark passages go, secrets are masked, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow.llm.decontamination import remove_contaminated
from arflow.llm.jobs import quality_model, word_tokenizer
from arflow.llm.packing import pack_pieces, split_documents
from arflow.llm.quality import score_quality
from arflow.llm.secret_scan import mask_secrets
from arflow.llm.simhash import drop_near_duplicates
from arflow.llm.staging import staged
from arflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model of the folder's labels does not reject."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    return score_quality(whole, quality_model(spark, sf_dir)).where("predicted = 1").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_document_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return mask_secrets(docs)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their places in sequences of 2048."""
    return pack_pieces(split_documents(docs, word_tokenizer()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret scan", mask_document_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order on the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
