"""Continuous jobs over the stream of status changes.

The source is any streaming DataFrame with the ``status_changes`` columns,
typically ``spark.readStream.schema(...).parquet(folder)`` over a folder where
export files land. Every job keeps its running state in Spark's state store
(checkpointed under ``checkpoint``), writes per-batch updates with
:mod:`dropscope.streaming.log_table`, and is therefore safe to stop and
restart at any point.

Re-delivered rows are removed by a streaming de-duplication on the source
row (file and line); its state holds one entry per source row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from dropscope.functions.dates import MICROS_PER_DAY, day_start_micros, parse_change_date
from dropscope.functions.text import contains_dropout_word, fold_status, normalize_key
from dropscope.streaming import log_table

LATE_AFTER_DAYS = 180
# Event-time slack kept before a month's counts are finalised: the lateness
# bound plus a month plus a margin for rows dated slightly after arrival.
MONTH_WATERMARK = "250 days"


def typed_changes(stream: DataFrame) -> DataFrame:
    """Normalised key, folded status and parsed date, each source row once."""
    return (stream.dropDuplicates(["src_file", "src_line"])
            .select(normalize_key("id_discente").alias("id_discente"),
                    fold_status("situacao").alias("situacao"),
                    parse_change_date("data_alteracao_situacao").alias("change_date"),
                    "recorded_at", "src_file", "src_line"))


def _start(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
           available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: log_table.write_batch(batch, batch_id, path)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_latest_status(stream: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain every student's latest status change.

    Latest means: change date with missing dates latest, then arrival time,
    then source file and line. The pick is a maximum, so a late row with an
    earlier date never replaces a later one.
    """
    rows = typed_changes(stream).where(F.col("id_discente").isNotNull())
    latest = rows.groupBy("id_discente").agg(
        F.max(F.struct(F.col("change_date").isNull().alias("_undated"), "change_date",
                       "recorded_at", "src_file", "src_line", "situacao")).alias("_b"),
        F.count(F.lit(1)).alias("changes"))
    out = latest.select("id_discente", F.col("_b.situacao").alias("situacao"),
                        F.col("_b.change_date").alias("change_date"), "changes")
    return _start(out, path, checkpoint, available_now=available_now)


def read_latest_status(spark: SparkSession, path: str) -> DataFrame:
    return log_table.read_current(spark, path, ["id_discente"],
                                  ["situacao", "change_date", "changes"])


def start_dropout_alerts(stream: DataFrame, cohort_keys: DataFrame, path: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per distinct (student, folded status, change date) of a cohort
    student whose status names a dropout, stamped with its first arrival.

    ``cohort_keys`` is a static table of normalised keys joined to the stream.
    """
    rows = typed_changes(stream).where(
        F.col("id_discente").isNotNull() & contains_dropout_word("situacao"))
    in_cohort = rows.join(cohort_keys, "id_discente", "left_semi")
    alerts = in_cohort.groupBy("id_discente", "situacao", "change_date").agg(
        F.min("recorded_at").alias("first_recorded_at"))
    return _start(alerts, path, checkpoint, available_now=available_now)


def read_dropout_alerts(spark: SparkSession, path: str) -> DataFrame:
    log = spark.read.parquet(path)
    return log.groupBy("id_discente", "situacao", "change_date").agg(
        F.min("first_recorded_at").alias("first_recorded_at"))


def is_on_time(late_after_days: int = LATE_AFTER_DAYS):
    """A change is on time when its date is readable and it arrived at most
    ``late_after_days`` after the start of that date."""
    return F.col("change_date").isNotNull() & (
        F.unix_micros("recorded_at")
        <= day_start_micros("change_date") + late_after_days * MICROS_PER_DAY)


def start_monthly_counts(stream: DataFrame, path: str, checkpoint: str,
                         watermark: str | None = MONTH_WATERMARK,
                         available_now: bool = True) -> StreamingQuery:
    """Count on-time status changes per month and status.

    State is kept per (month, status, student) so both the change count and
    the distinct student count are exact; with a watermark, the state of a
    month is dropped once no on-time row can still reach it. Event time is the
    change month or the arrival month, whichever is earlier, so a change dated
    in the future doesn't close months that still receive rows.
    """
    month = F.trunc("change_date", "month")
    rows = typed_changes(stream).where(is_on_time()).select(
        month.alias("month"), "situacao", "id_discente",
        F.least(month, F.trunc("recorded_at", "month")).cast("timestamp").alias("event_month"))
    if watermark:
        rows = rows.withWatermark("event_month", watermark)
    per_student = rows.groupBy("event_month", "month", "situacao", "id_discente").agg(
        F.count(F.lit(1)).alias("changes"))
    return _start(per_student, path, checkpoint, available_now=available_now)


def read_monthly_counts(spark: SparkSession, path: str) -> DataFrame:
    counts = log_table.read_current(
        spark, path, ["event_month", "month", "situacao", "id_discente"], ["changes"])
    # A month with future-dated changes has several event months.
    per_student = counts.groupBy("month", "situacao", "id_discente").agg(
        F.sum("changes").alias("changes"))
    return per_student.groupBy("month", "situacao").agg(
        F.sum("changes").alias("changes"), F.count("id_discente").alias("students"))


# Arrival times may be this much out of order.
ARRIVAL_DISORDER = dt.timedelta(hours=1)
# A month's rows are counted in this many parts, so that no task gets all of a very full month.
MONTH_PARTS = 16
_FINALITY = "month date, part int, changes long, late_changes long, final boolean"


def last_on_time(month: dt.date, late_after_days: int = LATE_AFTER_DAYS) -> dt.datetime:
    """The latest arrival (UTC) at which a change of the month can be on time."""
    following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return (dt.datetime(following.year, following.month, 1, tzinfo=dt.timezone.utc)
            + dt.timedelta(days=late_after_days - 1))


def _count_until_final(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a batch adds to a part of a month, and once, through a timer, that the month is final."""
    month, part = key
    counts = [0, 0]
    if not state.hasTimedOut:
        for frame in frames:
            late = int(frame["late"].sum())
            counts[0] += len(frame) - late
            counts[1] += late
    due = int((last_on_time(month) - ARRIVAL_DISORDER).timestamp() * 1000)
    marked = state.exists and state.get[0]
    final = not marked and (state.hasTimedOut or state.getCurrentWatermarkMs() > due)
    state.update((marked or final,))
    if not marked and not final:
        state.setTimeoutTimestamp(due)
    yield pd.DataFrame({"month": [month], "part": [part], "changes": counts[:1], "late_changes": counts[1:], "final": [final]})


def start_month_finality(stream: DataFrame, path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Count on-time and late changes per month, and mark each month final once.

    The stream's clock is the arrival time, so a change dated in the future
    closes nothing. A month is final when the clock passes the last moment at
    which one of its changes could be on time; a timer in the state then fires,
    also after a restart. Re-deliveries are recognised until the clock passes
    them, and later ones are too old to enter the state.
    """
    rows = (stream.withWatermark("recorded_at", f"{int(ARRIVAL_DISORDER.total_seconds())} seconds")
            .dropDuplicates(["src_file", "src_line", "recorded_at"])
            .withColumn("change_date", parse_change_date("data_alteracao_situacao"))
            .where("change_date is not null")
            .select("recorded_at", F.trunc("change_date", "month").alias("month"),
                    F.pmod(F.xxhash64("src_file", "src_line"), F.lit(MONTH_PARTS)).cast("int").alias("part"),
                    (~is_on_time()).alias("late")))
    counts = rows.groupBy("month", "part").applyInPandasWithState(
        _count_until_final, _FINALITY, "final boolean", "append", GroupStateTimeout.EventTimeTimeout)
    return _start(counts, path, checkpoint, "append", available_now)


def read_month_finality(spark: SparkSession, path: str) -> DataFrame:
    """month, final_after, changes, late_changes and final for each month seen."""
    last_day = F.last_day("month")
    final_after = F.timestamp_micros(day_start_micros(last_day) + LATE_AFTER_DAYS * MICROS_PER_DAY)
    return (log_table.read_all(spark, path).groupBy("month").agg(
        F.sum("changes").alias("changes"), F.sum("late_changes").alias("late_changes"), F.max("final").alias("final"))
        .select("month", final_after.alias("final_after"), "changes", "late_changes", "final"))
