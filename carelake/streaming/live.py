"""Summaries kept current as CSV files arrive, with checkpointed streaming state.

Each summary is a streaming aggregation whose state lives in the checkpoint, so
a run reads only the files that are new since the last run and never rescans
the history. Late rows need no watermark: state is kept per key for all time,
so a late row simply updates its key.

Publishing works from a change log. The aggregation runs in ``update`` mode,
so each micro-batch emits only the keys whose figures changed, and those rows
are written to the batch's own change folder. Once per run the new change
folders are merged into a new snapshot of the summary: the newest change of
each key replaces its row and every other row is kept. The catalog table then
points at that snapshot. A backfill of many micro-batches therefore costs one
snapshot write per run, not one per micro-batch. A run that stopped before
merging is merged by the next one, and merging the same changes again gives the
same snapshot.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carelake.functions.predicates import all_not_null
from carelake.operators.relational import best_row_struct
from carelake.plans.gold import LEDGER_ORDER, PATIENT_COLUMNS
from carelake.plans.silver import silver_patients
from carelake.sources import files
from carelake.sources.catalog import Lakehouse
from carelake.streaming.ingest import DEFAULT_FILES_PER_BATCH, StreamLayout, pin_schema, read_text_stream, rescue

LIVE_LAYER = "gold"


def typed_stream(spark: SparkSession, source: str, layout: StreamLayout, schema: T.StructType | None = None, max_files: int | None = None) -> DataFrame:
    """The files of ``source`` as a typed stream under the table's pinned schema."""
    pinned = pin_schema(spark, source, layout.schema_file, schema)
    return rescue(read_text_stream(spark, source, pinned, max_files or DEFAULT_FILES_PER_BATCH), pinned)


def run_until_caught_up(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None], name: str, output_mode: str = "update") -> None:
    """Process everything available, calling ``on_batch`` per micro-batch, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class ChangeLog:
    """Changed rows of a keyed summary, logged per micro-batch and merged into a snapshot once per run.

    Snapshots live in the stream's state folder, one per merge
    (``snapshots/through-<batch>``), and the catalog table points at the newest
    one. A merge therefore always starts from this stream's own last snapshot,
    never from whatever a table of the same name holds.
    """

    def __init__(self, lake: Lakehouse, table: str, keys: list[str], layout: StreamLayout, ddl: str):
        self.lake = lake
        self.table = table
        self.keys = keys
        self.ddl = ddl
        self.changes = f"{layout.root}/state/{layout.table}/changes"
        self.snapshots = f"{layout.root}/state/{layout.table}/snapshots"

    def sink(self, shape: Callable[[DataFrame], DataFrame] = lambda b: b) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing the batch's changed rows to its own folder.

        A replayed batch replaces the folder its earlier attempt wrote.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            rows = shape(batch).withColumn("_batch", F.lit(batch_id).cast("bigint"))
            rows.write.mode("overwrite").parquet(f"{self.changes}/batch-{batch_id:012d}")

        return write

    def _snapshot(self, batch_id: int) -> str:
        return f"{self.snapshots}/through-{batch_id:012d}"

    def _merged_through(self) -> int:
        """The newest complete snapshot (one with its success marker), or -1."""
        spark = self.lake.spark
        ids = [int(n.split("-")[1]) for n in files.list_names(spark, self.snapshots) if n.startswith("through-")]
        complete = [i for i in ids if files.exists(spark, f"{self._snapshot(i)}/_SUCCESS")]
        return max(complete, default=-1)

    def merge(self) -> DataFrame:
        """Fold the change folders newer than the last snapshot into a new snapshot and publish it."""
        spark = self.lake.spark
        done = self._merged_through()
        names = files.list_names(spark, self.changes)
        pending = sorted(i for i in (int(n.split("-")[1]) for n in names if n.startswith("batch-")) if i > done)
        if pending:
            changes = spark.read.parquet(*[f"{self.changes}/batch-{i:012d}" for i in pending])
            # A key has at most one change per micro-batch, so each window holds at most one row per batch.
            newest = Window.partitionBy(*self.keys).orderBy(F.col("_batch").desc())
            latest = changes.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn", "_batch")
            if done >= 0:
                base = spark.read.parquet(self._snapshot(done))
                same_key = reduce(lambda a, b: a & b, [base[k].eqNullSafe(latest[k]) for k in self.keys])
                merged = base.join(latest, same_key, "left_anti").unionByName(latest)
            else:
                merged = latest
            merged.write.mode("overwrite").parquet(self._snapshot(pending[-1]))
            done = pending[-1]
        if done < 0:
            return spark.createDataFrame([], self.ddl)
        return self.lake.register_external(LIVE_LAYER, self.table, self._snapshot(done))


def maintain_kpi_summary(lake: Lakehouse, source: str, stream_root: str, schema: T.StructType | None = None, max_files: int | None = None) -> DataFrame:
    """Per-patient encounter count and claim cost, kept as ``gold.kpi_summary_live``."""
    spark = lake.spark
    layout = StreamLayout(stream_root, "kpi_summary_live")
    enc = typed_stream(spark, source, layout, schema, max_files)
    clean = enc.where(all_not_null([F.col("Id"), F.col("PATIENT"), F.col("START")]))
    agg = clean.groupBy(F.col("PATIENT").alias("patient_id")).agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.avg("TOTAL_CLAIM_COST").alias("avg_cost"),
        F.sum("TOTAL_CLAIM_COST").alias("total_cost"),
    )
    log = ChangeLog(lake, "kpi_summary_live", ["patient_id"], layout, "patient_id string, encounter_count bigint, avg_cost double, total_cost double")
    run_until_caught_up(agg, layout.checkpoint, log.sink(), "kpi_summary_live")
    return log.merge()


def maintain_child_counts(lake: Lakehouse, sources: dict[str, str], stream_root: str, schemas: dict[str, T.StructType] | None = None, max_files: int | None = None) -> DataFrame:
    """Per-patient row counts of the child tables, one stateful query over the union of their streams.

    ``sources`` maps an output count name to the folder of that child table.
    """
    spark = lake.spark
    schemas = schemas or {}
    sources = dict(sorted(sources.items()))  # the stored state depends on the order
    parts = []
    for i, (name, folder) in enumerate(sources.items()):
        layout = StreamLayout(stream_root, f"child_{name}")
        s = typed_stream(spark, folder, layout, schemas.get(name), max_files)
        parts.append(s.where(F.col("PATIENT").isNotNull()).select(F.col("PATIENT").alias("patient_id"), F.lit(i).alias("_kind")))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    agg = unioned.groupBy("patient_id").agg(*[F.count_if(F.col("_kind") == i).alias(n) for i, n in enumerate(sources)])
    layout = StreamLayout(stream_root, "patient_child_counts")
    ddl = "patient_id string, " + ", ".join(f"{n} bigint" for n in sources)
    log = ChangeLog(lake, "patient_child_counts", ["patient_id"], layout, ddl)
    run_until_caught_up(agg, layout.checkpoint, log.sink(), "patient_child_counts")
    return log.merge()


def summary_from_counts(patients: DataFrame, counts: DataFrame, count_names: list[str]) -> DataFrame:
    """Cleaned patients joined to maintained child counts, 0 where a patient has none."""
    clean = silver_patients(patients).select(*PATIENT_COLUMNS)
    joined = clean.join(counts, clean["patient_id"] == counts["patient_id"], "left")
    return joined.select(
        *[clean[c] for c in PATIENT_COLUMNS],
        *[F.coalesce(counts[n], F.lit(0)).cast("bigint").alias(n) for n in count_names],
    )


def maintain_top_descriptions(
    lake: Lakehouse, source: str, stream_root: str, table: str, count_name: str, k: int = 15, schema: T.StructType | None = None, max_files: int | None = None
) -> DataFrame:
    """The k most frequent DESCRIPTION values, from complete per-description counts.

    The full counts are kept (in state and in ``<table>_counts``), so a value that
    drops out of the top and later climbs back has its whole count. NULL is a
    description of its own.
    """
    spark = lake.spark
    layout = StreamLayout(stream_root, table)
    s = typed_stream(spark, source, layout, schema, max_files)
    counts = s.groupBy(F.col("DESCRIPTION").alias("description")).agg(F.count(F.lit(1)).alias(count_name))
    log = ChangeLog(lake, f"{table}_counts", ["description"], layout, f"description string, {count_name} bigint")
    run_until_caught_up(counts, layout.checkpoint, log.sink(), table)
    order = [F.col(count_name).desc(), F.col("description").asc_nulls_last()]
    top = log.merge().orderBy(*order).limit(k)
    return lake.overwrite(top, LIVE_LAYER, table).orderBy(*order)


LATEST_LINE_COLUMNS = (
    ("FROMDATE", "transaction_date"),
    ("AMOUNT", "amount"),
    ("OUTSTANDING", "outstanding"),
    ("PAYMENTS", "payments"),
    ("ADJUSTMENTS", "adjustments"),
)


def maintain_latest_transaction(lake: Lakehouse, source: str, stream_root: str, schema: T.StructType | None = None, max_files: int | None = None) -> DataFrame:
    """Each claim's latest ledger line, kept as a ``min(struct)`` per CLAIMID in streaming state.

    A late line replaces the kept one only if it ranks higher.
    """
    spark = lake.spark
    layout = StreamLayout(stream_root, "latest_transaction_live")
    s = typed_stream(spark, source, layout, schema, max_files)
    payload = [src for src, _ in LATEST_LINE_COLUMNS]
    best = best_row_struct(s, list(LEDGER_ORDER), payload)
    agg = s.where(F.col("CLAIMID").isNotNull()).groupBy(F.col("CLAIMID").alias("claim_id")).agg(F.min(best).alias("_best"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.select("claim_id", *[F.col(f"_best._p{j}").alias(out) for j, (_, out) in enumerate(LATEST_LINE_COLUMNS)])

    ddl = "claim_id string, transaction_date timestamp, amount double, outstanding double, payments double, adjustments double"
    log = ChangeLog(lake, "latest_transaction_live", ["claim_id"], layout, ddl)
    run_until_caught_up(agg, layout.checkpoint, log.sink(shape), "latest_transaction_live")
    return log.merge()
