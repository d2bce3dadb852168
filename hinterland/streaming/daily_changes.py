"""Keep the current gazetteer up to date as daily files arrive, as a stream.

Modification files (raw lines with file_name, line_no, file_date) and delete
files (geonameid, name, comment, file_date) land as Parquet in two folders.
A Structured Streaming query reads both folders, and each micro-batch:

* sets aside the lines that cannot be applied, with their reason;
* appends the batch's change and delete events to the table as
  `events/batch=<id>`.

The current table is the last-writer-wins merge of a snapshot with the
events written since: per id, the event with the largest (file date,
changes before deletes, line number, file name) wins, and the id is absent
when that event is a delete. Because the merge compares event keys instead
of trusting arrival order, a file that arrives late or twice cannot make the
table wrong. Every `compact_every` batches the snapshot is rewritten with all
events folded in (deletes kept as tombstones, so a late older change cannot
resurrect an id), which bounds the work of reading the table.

Exactly once: the stream's checkpoint records which files each batch read
and which batches committed, so after a stop and restart no file is applied
twice and none is skipped; a batch replayed after a failure rewrites its own
`batch=<id>` folders with the same content.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hinterland.operators.snapshots import CHANGE, DELETE
from hinterland.schema import GAZETTEER_COLUMNS, GAZETTEER_SCHEMA
from hinterland.sources.change_files import applicable_changes, quarantine

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("line", T.StringType()),
    ]
)

DELETES_SCHEMA = T.StructType(
    [
        T.StructField("geonameid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("file_date", T.DateType()),
    ]
)

# One event: its order key, whether it deletes, and the record it installs.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("geonameid", T.LongType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("kind", T.IntegerType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        *[f for f in GAZETTEER_SCHEMA.fields if f.name != "geonameid"],
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

_ORDER = ["file_date", "kind", "line_no", "file_name"]
_VALUE_COLUMNS = [c for c in GAZETTEER_COLUMNS if c != "geonameid"]


def _events_from_changes(changes: DataFrame) -> DataFrame:
    parsed = applicable_changes(changes)
    return parsed.select(
        "geonameid",
        "file_date",
        F.lit(CHANGE).alias("kind"),
        "line_no",
        "file_name",
        *_VALUE_COLUMNS,
    )


def _events_from_deletes(deletes: DataFrame) -> DataFrame:
    return deletes.select(
        "geonameid",
        "file_date",
        F.lit(DELETE).alias("kind"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("file_name"),
        *[F.lit(None).cast(GAZETTEER_SCHEMA[c].dataType).alias(c) for c in _VALUE_COLUMNS],
    )


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def last_writer_wins(events: DataFrame) -> DataFrame:
    """One event per id: the one with the largest order key (a partial aggregation)."""
    payload = F.struct(*[F.col(c) for c in EVENT_SCHEMA.fieldNames() if c != "geonameid"])
    return (
        events.groupBy("geonameid")
        .agg(F.max_by(payload, F.struct(*[F.col(c) for c in _ORDER])).alias("_e"))
        .select("geonameid", "_e.*")
    )


class GazetteerTable:
    """The current gazetteer kept as a snapshot plus daily events, in `table_dir`."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir

    def _path(self, *parts: str) -> str:
        return os.path.join(self.table_dir, *parts)

    def _read(self, schema: T.StructType, *parts: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(self._path(*parts))
        except AnalysisException:
            return None

    def initialize(self, start: DataFrame) -> None:
        """Write the starting table (one record per id) unless the table exists."""
        if self._read(T.StructType([T.StructField("v", T.LongType())]), "snapshot_done") is not None:
            return
        snap = start.select(
            "geonameid",
            F.lit(None).cast("date").alias("file_date"),
            F.lit(-1).alias("kind"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("string").alias("file_name"),
            *_VALUE_COLUMNS,
        )
        self._write_snapshot(_typed(snap, EVENT_SCHEMA), -1)

    def _write_snapshot(self, events: DataFrame, version: int) -> None:
        events.write.mode("overwrite").parquet(self._path("snapshot", f"v={version}"))
        # The marker is written after the snapshot, so a snapshot without one
        # (a write that died) is never read.
        self.spark.range(1).select(F.lit(version).cast("bigint").alias("v")).write.mode("overwrite").parquet(
            self._path("snapshot_done", f"at={version}")
        )

    def _latest_snapshot(self) -> int:
        done = self._read(T.StructType([T.StructField("v", T.LongType())]), "snapshot_done")
        if done is None:
            raise RuntimeError(f"no table in {self.table_dir}; call initialize first")
        return done.agg(F.max("v")).first()[0]

    def _merged_events(self) -> DataFrame:
        v = self._latest_snapshot()
        snap = self.spark.read.schema(EVENT_SCHEMA).parquet(self._path("snapshot", f"v={v}"))
        schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("batch", T.LongType())])
        ev = self._read(schema, "events")
        if ev is not None:
            snap = snap.unionByName(ev.filter(F.col("batch") > v).drop("batch"))
        return last_writer_wins(snap)

    def current(self) -> DataFrame:
        """The current gazetteer: one row per surviving id, the 19 dump columns."""
        return self._merged_events().filter(F.col("kind") != DELETE).select(*GAZETTEER_COLUMNS)

    def quarantined(self) -> DataFrame:
        q = self._read(T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("batch", T.LongType())]), "quarantine")
        if q is None:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return q.select(*QUARANTINE_SCHEMA.fieldNames())

    def apply_batch(self, raw: DataFrame, batch_id: int, compact_every: int) -> None:
        """Apply one micro-batch of raw change lines and delete rows."""
        raw = raw.persist()
        changes = raw.filter(F.col("source") == "changes").select("file_name", "line_no", "file_date", "line")
        deletes = raw.filter(F.col("source") == "deletes").select("geonameid", "file_date")
        _typed(quarantine(changes), QUARANTINE_SCHEMA).write.mode("overwrite").parquet(
            self._path("quarantine", f"batch={batch_id}")
        )
        events = _events_from_changes(changes).unionByName(_events_from_deletes(deletes))
        _typed(events, EVENT_SCHEMA).write.mode("overwrite").parquet(self._path("events", f"batch={batch_id}"))
        raw.unpersist()
        if compact_every and (batch_id + 1) % compact_every == 0:
            self._write_snapshot(_typed(self._merged_events(), EVENT_SCHEMA), batch_id)


def start_daily_change_stream(
    spark: SparkSession,
    changes_dir: str,
    deletes_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    start: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that applies daily files to the table in `table_dir`.

    start: the starting table (for example the dump reduced to one record per
    id); only used when the table does not exist yet. With available_now the
    query processes every file present and stops; otherwise it keeps running
    and picks up files as they land.
    """
    table = GazetteerTable(spark, table_dir)
    if start is not None:
        table.initialize(start)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = reader.schema(CHANGES_SCHEMA).parquet(changes_dir).select(
        F.lit("changes").alias("source"),
        "file_name",
        "line_no",
        "file_date",
        "line",
        F.lit(None).cast("bigint").alias("geonameid"),
    )
    deletes = reader.schema(DELETES_SCHEMA).parquet(deletes_dir).select(
        F.lit("deletes").alias("source"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        "file_date",
        F.lit(None).cast("string").alias("line"),
        "geonameid",
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.apply_batch(batch, batch_id, compact_every)

    writer = (
        changes.unionByName(deletes)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
