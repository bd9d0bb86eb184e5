"""Funnel stage counts kept current while status requests stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arflow.operators import crm as C
from arflow.operators import merge as M
from arflow.schemas import CHANGE_REQUESTS_SCHEMA
from arflow.sources import changes as CH
from arflow.streaming.changes import read_latest, stream_source, write_version


def board(contacts: DataFrame, crm_data: DataFrame, winners: DataFrame | None) -> DataFrame:
    """Counts per stage after the status changes in ``winners``; ``contacts`` has a ``telefone`` a row."""
    state = crm_data.select("telefone", "status_crm", "observacao")
    if winners is not None:
        newest = winners.select("telefone", F.col("__w_status_crm.v").alias("__new"))
        state = state.join(newest, "telefone", "full_outer").select(
            "telefone", F.coalesce("__new", "status_crm").alias("status_crm"), "observacao")
    return C.funnel_board(C.attach_funnel_state(contacts, state))


def start_funnel_board(spark: SparkSession, source: str, contacts: DataFrame, crm_data: DataFrame, root: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over the request files in ``source``; runs until caught up.

    Each batch folds its requests into the newest status of every changed phone
    and writes a new board. The highest ``seq`` wins, so late and repeated
    requests do no harm, and a batch that is run again gives the same versions.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        changes = M.validate_funnel_changes(CH.funnel_changes_from(CH.decode_changes(batch))).where("accepted")
        winners = M.winning_values(changes, M.FUNNEL_KEYS, ["status_crm"])
        before = read_latest(batch.sparkSession, f"{root}/statuses", before=batch_id)
        if before is not None:
            winners = M.combine_winners(before, winners, M.FUNNEL_KEYS, ["status_crm"])
        stored = write_version(winners, f"{root}/statuses", batch_id)
        write_version(board(contacts, crm_data, stored), f"{root}/board", batch_id)

    reader = spark.readStream.schema(CHANGE_REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(stream_source(spark, source)).writeStream.foreachBatch(update)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def current_board(spark: SparkSession, contacts: DataFrame, crm_data: DataFrame, root: str) -> DataFrame:
    """The board after the last batch, or that of the saved state if none has run."""
    latest = read_latest(spark, f"{root}/board")
    return board(contacts, crm_data, None) if latest is None else latest
