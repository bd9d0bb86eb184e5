"""Receivable CSV exports read from the folder where they landed, large files by many tasks.

Spark cuts a large file into parts at line ends. Which encoding a file has, which
header and how many lines lie before a part only shows from all its parts, so the
lines are stored once with their order within the part, and one small row about
each part is worked out from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arflow.sources import exports as EX
from arflow.sources.tables import written


def _decoded(line: Column, is_utf8: Column) -> Column:
    """The text of a line in the encoding of its file, without the CR of a CRLF line end."""
    text = F.when(is_utf8, F.decode(line, "UTF-8")).otherwise(F.decode(line, "ISO-8859-1"))
    return F.regexp_replace(text, r"\r\z", "")


def stored_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The bytes of all lines that are not blank, by file, ``part`` (its first byte) and rising ``at`` in the part."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(paths)
    return written(
        lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), "value")
        .where(~F.col("value").isin("", "\r"))
        .select("path", "part", F.monotonically_increasing_id().alias("at"), F.col("value").cast("binary").alias("bytes"),
                F.is_valid_utf8("value").alias("is_utf8")), "csv-lines")


def file_parts(lines: DataFrame) -> DataFrame:
    """One row per part: where its ``at`` starts, the lines ``before`` it, and the encoding of its file."""
    whole = Window.partitionBy("path")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "part").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.bool_and("is_utf8").alias("is_utf8"))
    return written(parts.select("path", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                                F.bool_and("is_utf8").over(whole).alias("is_utf8")), "csv-parts")


def scan_landed_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Rows of every file under ``paths`` in the four standard columns, as ``scan_csv_exports`` gives them.

    ``path`` is the file's address as Spark states it, ``line`` numbers the lines that
    are not blank after the header from 1. A byte order mark is no part of the header. Files
    that lack a required column, and empty ones, give no rows. A file may be of any size.
    """
    lines = stored_lines(spark, paths)
    parts = file_parts(lines)
    openings = parts.where("before = 0").select("path", "part", F.col("first").alias("at"), F.col("is_utf8").alias("utf8"))
    # Nearly always 0: the headers are then sought in the first part of each file only.
    last = openings.agg(F.max("part")).first()[0] or 0
    header = EX.split_fields(_decoded(F.col("bytes"), F.col("utf8")))
    headers = lines.where(F.col("part") <= last).join(openings, ["path", "part", "at"]).select("path", header.alias("header"))
    places = {k: p.cast("int") for k, p in EX.csv_header_positions(F.col("header")).items()}
    layout = headers.select("path", F.size("header").alias("width"), *[p.alias(f"p_{k}") for k, p in places.items()]).where(
        " AND ".join(["width >= 2", *(f"p_{k} > 0" for k in EX.STANDARD_COLUMNS)]))
    # One small row per part. Spark broadcasts the table while its stored size allows that.
    known = written(parts.join(layout, "path"), "csv-layout")
    rows = (lines.drop("is_utf8").join(known, ["path", "part"])
            .withColumn("line", F.col("at") - F.col("first") + F.col("before"))
            .where("line > 0")
            .withColumn("fields", EX.split_fields(_decoded(F.col("bytes"), F.col("is_utf8"))))
            .where(F.size("fields") <= F.col("width")))
    return rows.select("path", "line", *[EX.field_at(F.col("fields"), F.col(f"p_{k}")).alias(k) for k in EX.STANDARD_COLUMNS])
