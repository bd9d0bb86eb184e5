"""The operators of this package applied to the tables of a data folder.

Each function takes the session and the folder and returns the result for the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow.llm import licences, whitening
from arflow.llm.decontamination import find_benchmark_passages
from arflow.llm.extraction import extract_main_text
from arflow.llm.packing import pack_pieces, split_documents
from arflow.llm.periodic_runs import collapse_periodic_runs
from arflow.llm.quality import QualityModel, fit_quality_model, score_quality
from arflow.llm.repeated_passages import remove_repeated_passages
from arflow.llm.secret_scan import BASE_RULES, RULES, find_secrets
from arflow.llm.simhash import simhash_components
from arflow.llm.topk import scaled_vectors, top_inner_products
from arflow.llm.url_reputation import UrlRule, host_reputation, judge_urls, with_host_and_path
from arflow.llm.warc_zip import archive_pages
from arflow.sources.tables import read_table

#: Rules that a page's url is held against before its host's reputation.
URL_RULES = (UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"), UrlRule("allow", "www.example.com", "/en/"),
             UrlRule("block", "net", "/es/"), UrlRule("block", "net", "/fr/"))


def word_tokenizer() -> str:
    """The tokenizer file that sequences are packed with, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never trained on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """The quality model of the folder's labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(F.col("doc_id"))).select("doc_id", "quality")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chosen = labels.where("quality IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(4000)
    return fit_quality_model(documents.join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(documents, quality_model(spark, data_dir))
    return scored.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         "score", "predicted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, with its place in the text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048, with a checksum of the tokens."""
    pieces = split_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_components(read_table(spark, data_dir, "documents"), shingle=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by exact integer inner product."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives in ZIP packages and read back, without their payloads."""
    return archive_pages(read_table(spark, data_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``host`` and ``bad`` of labelled pages: 1 if the document that the url numbers is junk or toxic."""
    pages = with_host_and_path(read_table(spark, data_dir, "pages").select("url"))
    number = F.regexp_extract("path", r"/(\d{1,18})[^/]*/?$", 1)
    pages = pages.select("host", F.when(number != "", number.cast("bigint")).alias("doc_id"))
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    return pages.join(read_table(spark, data_dir, "labels").select("doc_id", bad.alias("bad")), "doc_id").select(
        "host", "bad")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by listed rules or its host's reputation."""
    reputation = host_reputation(page_outcomes(spark, data_dir))
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), reputation, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_share")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, all spans, and a digest of those of the base rules."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"), RULES)
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    own = listed(F.filter("secrets", lambda s: s["kind"].isin(*base)))
    return found.select("doc_id", *map(count, base), F.sha2(own.cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family and place."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = licences.fit_licence_model(licences.sample_passages(documents))
    return licences.find_licences(documents, model).select("doc_id", F.inline("licences"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 13 words or more that an earlier one holds."""
    left = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("document.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened principal components of every vector, one row for each."""
    vectors = scaled_vectors(read_table(spark, data_dir, "embeddings"))
    vectors = vectors.where(F.array_max(F.transform("v", F.abs)) < whitening.LARGEST // 2).select(
        "vec_id", F.transform("v", lambda x: x.cast("bigint") + 1000000).alias("v"))
    fit = whitening.fit_whitening(vectors, 32)
    whitened = whitening.whiten(vectors, fit).drop("v")
    explained = F.lit(fit.explained.tolist()).cast("array<double>")
    error = F.lit(whitening.identity_error(whitened))
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), error.alias("identity_error"))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Runs of every document: how many, the one with most repeats, and digests of all runs and of the kept words."""
    found = collapse_periodic_runs(documents.select("doc_id", "text"))
    # Of equal numbers of repeats the first run wins; runs come by start, then period.
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    best = F.aggregate("runs", none, lambda top, run: F.when(
        top.isNull() | (run["length"] * top["period"] > top["length"] * run["period"]), run).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "document.doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
