"""Bronze ingest: arriving CSV files into a bronze table, each file once.

How a table is ingested
-----------------------
* **Pinned schema.** The first run infers column types from the files present
  (or takes a given schema) and stores it as JSON beside the checkpoint. Later
  runs reuse it and never infer again.
* **Header check.** The stream takes note of files, and each micro-batch reads
  its files by their own headers. A file whose header differs in names or order
  stops the run with an error naming the file; values are never shifted.
* **New columns** also stop the run, with an error naming them, before any row of
  the batch is written. :func:`accept_new_columns` stores the wider schema. The
  next run then takes up the same batch, and files without the columns still fit.
* **Rescue.** Fields are read as text and converted if they look like their type. A field
  that does not convert becomes NULL and its raw text goes to
  ``_rescued_data`` (a JSON object by column name, NULL on clean rows). A line
  with a wrong number of fields is kept there whole (``_record``), with each
  surplus field under ``_c<n>``, n being its position in the line from 0.
* **Rules.** Each micro-batch is checked in ``foreachBatch``: warn-rule
  violations are counted with ``observe`` while the rows are written; a fail
  rule raises inside the write, so the batch's files are never committed.
* **Exactly once.** The file source's checkpoint assigns files to numbered
  micro-batches; each batch overwrites its own folder ``batch-<id>``, so a batch
  replayed after a crash replaces its earlier attempt instead of adding rows.
  Rule counts are stored per batch the same way.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.scalar import Clock
from carelake.operators.quality import RuleViolation, enforce_fail_rules, ident, rule_aggregates, sql_text
from carelake.plans.bronze import BRONZE, BronzeTable
from carelake.sources import files
from carelake.sources.catalog import Lakehouse
from carelake.sources.csv import READ_OPTIONS, csv_scan, typed_text
from carelake.streaming.headers import CORRUPT, ChangedHeader, NewColumns, accept_header, all_columns, read_text_files, read_versions

RESCUED = "_rescued_data"
#: Columns of the source that lists arriving files. Contents are only read if asked for.
FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"
#: A field of a CSV record with the comma before it; the record itself needs one in front.
FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
#: The text of such a field.
FIELD_TEXT = """CASE WHEN field LIKE ',"%"' THEN replace(substr(field, 3, char_length(field) - 3), '""', '"') ELSE substr(field, 2) END"""
# Files per micro-batch by default, so a large backlog is taken in bounded batches.
# A fail-rule violation holds back the whole micro-batch it occurs in.
DEFAULT_FILES_PER_BATCH = 1000

RULE_HISTORY_SCHEMA = (
    "table_name string, run_id string, batch_id bigint, rule string, action string, failed_rows bigint, passed_rows bigint"
)


@dataclass(frozen=True)
class StreamLayout:
    """Where one table's stream keeps its state and output, under one root folder."""

    root: str
    table: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/state/{self.table}/checkpoint"

    @property
    def schema_file(self) -> str:
        return f"{self.root}/state/{self.table}/schema.json"

    @property
    def data(self) -> str:
        return f"{self.root}/data/{self.table}"

    @property
    def rule_history(self) -> str:
        return f"{self.root}/rule_history/{self.table}"


def bronze_table(entity: str | BronzeTable) -> BronzeTable:
    return entity if isinstance(entity, BronzeTable) else BRONZE[entity]


def pin_schema(
    spark: SparkSession, source: str, schema_file: str, schema: T.StructType | None = None, multi_line: bool = False
) -> T.StructType:
    """The stored schema; on the first run, store ``schema`` or the one inferred from the files present."""
    if files.exists(spark, schema_file):
        return T.StructType.fromJson(json.loads(files.read_text(spark, schema_file)))
    if schema is None:
        schema = csv_scan(spark, source, multi_line=multi_line).schema
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    files.write_text(spark, schema_file, schema.json())
    return schema


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """``(position, column_name, data_type)`` of a schema, from 1."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def read_text_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the CSV files in ``source``, every field as text, header checked against ``schema``."""
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType(), True) for f in schema.fields] + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    reader = (
        spark.readStream.options(**READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .schema(text_schema)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.csv(source)


def rescue(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text fields to the pinned types, keeping unconvertible text in ``_rescued_data``.

    The projection is written as SQL text: one parse instead of a round trip
    to the JVM for every piece of every column's expression.
    """
    typed = []
    entries = []
    for f in schema.fields:
        raw = ident(f.name)
        if isinstance(f.dataType, T.StringType):
            typed.append(f"{raw} AS {raw}")
            continue
        value = typed_text(raw, f.dataType.simpleString())
        typed.append(f"{value} AS {raw}")
        entries.append(f"{sql_text(f.name)}, CASE WHEN {raw} IS NOT NULL AND {value} IS NULL THEN {raw} END")
    # A line with too many or too few fields is kept whole; its surplus fields are named by their places.
    entries.append(f"'_record', {CORRUPT}")
    found = f"map_filter(map({', '.join(entries)}), (k, v) -> v IS NOT NULL)"
    n = len(schema.fields)
    surplus = f"slice(regexp_extract_all(concat(',', {CORRUPT}), {sql_text(FIELD)}, 0), {n + 1}, char_length({CORRUPT}) + 1)"
    named = f"map_from_entries(transform({surplus}, (field, i) -> struct(concat('_c', i + {n}), {FIELD_TEXT})))"
    found = f"CASE WHEN {CORRUPT} IS NULL THEN {found} ELSE map_concat({found}, {named}) END"
    rescued = f"CASE WHEN size({found}) > 0 THEN to_json({found}) END AS {RESCUED}"
    return df.selectExpr(*typed, rescued)


def bronze_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(RESCUED, T.StringType(), True)])


def register_bronze_table(lake: Lakehouse, spec: BronzeTable, layout: StreamLayout, schema: T.StructType) -> None:
    """Point catalog table ``bronze.<table>`` at the batch folders, with comment and ``quality = bronze``.

    An entry that already names this stream's folder and columns is left as it is.
    Another one is replaced; dropping an external table keeps its files.
    """
    spark = lake.spark
    lake.ensure_layer("bronze")
    name = f"bronze.{spec.table}"
    if lake.exists("bronze", spec.table) and lake.properties("bronze", spec.table).get("stream_folder") == layout.data:
        if lake.read("bronze", spec.table).schema.simpleString() == bronze_schema(schema).simpleString():
            return
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(
        name,
        path=layout.data,
        source="parquet",
        schema=bronze_schema(schema),
        description=spec.comment,
        recursiveFileLookup="true",
    )
    lake.set_properties("bronze", spec.table, {"quality": "bronze", "stream_folder": layout.data})


@dataclass
class IngestRun:
    """What one run of one table did."""

    table: str
    run_id: str
    batches: list[int] = field(default_factory=list)
    refused: NewColumns | ChangedHeader | None = None


def _watch_files(spark: SparkSession, source: str, max_files: int) -> DataFrame:
    """A stream of the paths of arriving files. Their contents are not read here."""
    reader = spark.readStream.format("binaryFile").schema(FILE_COLUMNS).option("maxFilesPerTrigger", str(max_files))
    return reader.load(source).select("path")


def _read_arrived(spark: SparkSession, paths: list[str], versions: list[T.StructType], multi_line: bool) -> DataFrame:
    """Typed rows of files of any schema version, with the columns of all versions."""
    columns = all_columns(versions)
    rows = spark.createDataFrame([], bronze_schema(columns))
    for version, text in read_text_files(spark, paths, versions, multi_line):
        found = rescue(text, version)
        lacking = {f.name: F.lit(None).cast(f.dataType) for f in columns if f.name not in found.columns}
        rows = rows.union(found.withColumns(lacking).select(rows.columns))
    return rows


def _rule_sink(spark: SparkSession, spec: BronzeTable, layout: StreamLayout, clock: Clock, run: IngestRun, versions: list[T.StructType], multi_line: bool):
    def sink(arrived: DataFrame, batch_id: int) -> None:
        paths = sorted({row.path for row in arrived.collect()})
        try:
            batch = _read_arrived(spark, paths, versions, multi_line)
        except (NewColumns, ChangedHeader) as exc:
            run.refused = exc
            raise
        obs = Observation(f"{spec.table}-{run.run_id}-{batch_id}")
        counted = batch.observe(obs, *rule_aggregates(batch, spec.rules, clock))
        checked = enforce_fail_rules(counted, spec.rules, clock, spec.source)
        try:
            checked.write.mode("overwrite").parquet(f"{layout.data}/batch-{batch_id:012d}")
        except Exception as exc:
            broken = [r.name for r in spec.fail_rules if f"fail rule {r.name} violated" in str(exc)]
            if broken:
                raise RuleViolation(f"{spec.source}: fail rule {', '.join(broken)} violated; batch {batch_id} not applied") from exc
            raise
        _write_history(spark, layout, f"batch-{batch_id:012d}-{run.run_id}.json", spec, run.run_id, batch_id, obs.get)
        run.batches.append(batch_id)

    return sink


@dataclass
class RunningIngest:
    """A started ingest: its streaming query and what it has done so far."""

    lake: Lakehouse
    spec: BronzeTable
    layout: StreamLayout
    run: IngestRun
    query: object


def start_ingest(
    lake: Lakehouse,
    source: str,
    entity: str | BronzeTable,
    stream_root: str,
    schema: T.StructType | None = None,
    clock: Clock | None = None,
    max_files_per_batch: int | None = None,
    multi_line: bool = False,
) -> RunningIngest:
    """Start ingesting the new CSV files of ``source`` into ``bronze.<entity>_bronze``; see :func:`ingest_bronze`."""
    spark = lake.spark
    spec = bronze_table(entity)
    clock = clock or Clock.at()
    layout = StreamLayout(stream_root, spec.table)
    pin_schema(spark, source, layout.schema_file, schema, multi_line)
    versions = read_versions(spark, layout.schema_file)
    register_bronze_table(lake, spec, layout, all_columns(versions))
    run = IngestRun(spec.source, uuid.uuid4().hex)
    query = (
        _watch_files(spark, source, max_files_per_batch or DEFAULT_FILES_PER_BATCH)
        .writeStream.queryName(f"bronze_{spec.source}_{run.run_id[:8]}")
        .foreachBatch(_rule_sink(spark, spec, layout, clock, run, versions, multi_line))
        .option("checkpointLocation", layout.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return RunningIngest(lake, spec, layout, run, query)


def finish_ingest(running: RunningIngest, stop_after_batches: int | None = None) -> IngestRun:
    """Wait for a started ingest (or stop it after some batches) and record an empty run."""
    spark, spec, run, query = running.lake.spark, running.spec, running.run, running.query
    try:
        if stop_after_batches is None:
            query.awaitTermination()
        else:
            while query.isActive and len(run.batches) < stop_after_batches:
                query.awaitTermination(0.2)
            query.stop()
    except Exception as exc:
        if run.refused:
            raise run.refused from exc
        cause = str(exc)
        broken = [r.name for r in spec.fail_rules if f"fail rule {r.name} violated" in cause]
        if broken:
            raise RuleViolation(f"{spec.source}: fail rule {', '.join(broken)} violated; batch not applied") from exc
        raise
    if not run.batches:
        _record_empty_run(spark, spec, running.layout, run)
    spark.sql(f"REFRESH TABLE bronze.{spec.table}")
    return run


def ingest_bronze(
    lake: Lakehouse,
    source: str,
    entity: str | BronzeTable,
    stream_root: str,
    schema: T.StructType | None = None,
    clock: Clock | None = None,
    max_files_per_batch: int | None = None,
    stop_after_batches: int | None = None,
    multi_line: bool = False,
) -> IngestRun:
    """Ingest the new CSV files of ``source`` into ``bronze.<entity>_bronze``.

    Runs with ``availableNow``: every file present and not yet ingested is
    processed, in batches of at most ``max_files_per_batch`` files, and the run
    ends. ``stop_after_batches`` stops the run early (the rest is picked up by
    the next run). ``entity`` names one of the health-record tables or describes another one.

    ``multi_line`` reads values that hold line breaks. Such files are not split, so each should fit a task.

    Raises :class:`RuleViolation` when a fail rule is violated, :class:`NewColumns` when a file has columns that the
    table lacks and :class:`ChangedHeader` when its known columns differ. None of these adds a row of the batch.
    """
    running = start_ingest(lake, source, entity, stream_root, schema, clock, max_files_per_batch, multi_line)
    return finish_ingest(running, stop_after_batches)


def accept_new_columns(lake: Lakehouse, path: str, entity: str | BronzeTable, stream_root: str, types: T.StructType | None = None) -> T.StructType:
    """Accept the columns of the CSV file at ``path``, which stopped an ingest, for the table and its next runs.

    New columns come after the old ones and are NULL in all rows stored so far. Their types come from ``types`` or, where
    it has none, from the file's text. Returns the table's columns.
    """
    spec = bronze_table(entity)
    layout = StreamLayout(stream_root, spec.table)
    columns = accept_header(lake.spark, path, layout.schema_file, types)
    register_bronze_table(lake, spec, layout, columns)
    return columns


def ingest_all(
    lake: Lakehouse,
    sources: dict[str, str],
    stream_root: str,
    schemas: dict[str, T.StructType] | None = None,
    clock: Clock | None = None,
    max_files_per_batch: int | None = None,
) -> dict[str, IngestRun]:
    """Ingest several tables at once: all streams run side by side, then each is awaited.

    Every stream finishes before an error is raised, so no query is left running;
    the first error (a fail-rule violation, say) is then re-raised.
    """
    clock = clock or Clock.at()
    schemas = schemas or {}
    started = {e: start_ingest(lake, src, e, stream_root, schemas.get(e), clock, max_files_per_batch) for e, src in sources.items()}
    done, errors = {}, []
    for entity, running in started.items():
        try:
            done[entity] = finish_ingest(running)
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return done


def _write_history(spark: SparkSession, layout: StreamLayout, name: str, spec: BronzeTable, run_id: str, batch_id: int | None, counts: dict) -> None:
    """Store one batch's rule counts as JSON lines, one file per attempt.

    A few dozen bytes per rule: written through the file system, not as a Spark
    job. A replayed batch writes its own file with the same counts; readers keep
    one per batch.
    """
    rows = int(counts.get("_rows", 0))
    lines = []
    for i, r in enumerate(spec.rules):
        failed = int(counts.get(f"_r{i}", 0))
        record = {
            "table_name": spec.source,
            "run_id": run_id,
            "batch_id": batch_id,
            "rule": r.name,
            "action": r.action,
            "failed_rows": failed,
            "passed_rows": rows - failed,
        }
        lines.append(json.dumps(record))
    files.write_text(spark, f"{layout.rule_history}/{name}", "\n".join(lines) + "\n")


def _record_empty_run(spark: SparkSession, spec: BronzeTable, layout: StreamLayout, run: IngestRun) -> None:
    """A run without new files still records zero counts for every rule."""
    if spec.rules:
        _write_history(spark, layout, f"run-{run.run_id}.json", spec, run.run_id, None, {})


def rule_history(spark: SparkSession, stream_root: str, entities=None) -> DataFrame:
    """Every recorded per-batch (and empty-run) rule count of the bronze streams, one record per batch."""
    parts = []
    for entity in entities or BRONZE:
        spec = BRONZE[entity]
        path = StreamLayout(stream_root, spec.table).rule_history
        if spec.rules and files.exists(spark, path):
            records = spark.read.schema(RULE_HISTORY_SCHEMA).json(path)
            batches = records.where(F.col("batch_id").isNotNull()).dropDuplicates(["table_name", "batch_id", "rule"])
            parts.append(batches.unionByName(records.where(F.col("batch_id").isNull())))
    if not parts:
        return spark.createDataFrame([], RULE_HISTORY_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accumulated_rule_metrics(spark: SparkSession, stream_root: str, entities=None) -> DataFrame:
    """Failed and passed rows per table and rule, summed over every run of the streams."""
    return (
        rule_history(spark, stream_root, entities)
        .groupBy("table_name", "rule", "action")
        .agg(F.sum("failed_rows").cast("bigint").alias("failed_rows"), F.sum("passed_rows").cast("bigint").alias("passed_rows"))
    )


def rescued_fields(bronze: DataFrame, key: str = "Id") -> DataFrame:
    """One row per rescued field: ``(id, column_name, raw_text)``."""
    entries = F.from_json(F.col(RESCUED), T.MapType(T.StringType(), T.StringType()))
    return bronze.where(F.col(RESCUED).isNotNull()).select(
        F.col(key).cast("string").alias("id"), F.explode(entries).alias("column_name", "raw_text")
    )
