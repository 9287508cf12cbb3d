"""Language-model enrichment and generated column documentation.

The model is supplied by the caller as a batch function from a pandas Series of
prompts to a Series of replies, so the library carries no client or key and
tests can pass a deterministic stand-in.

Enrichment calls the model once per distinct non-NULL value: the values are
deduplicated by a shuffle (map-side combined, so a very frequent value costs
one partial row per task), the model runs in ``mapInPandas`` over Arrow
batches, and the replies are written to storage before they are joined back.
Re-running or retrying the join therefore never calls the model again. A task
that calls the model saves the replies as they arrive, and a retry reads them
first; only replies that were lost before they were saved are asked for again.
The reply table has one row per distinct value, so the join back is a broadcast
whenever that table is small.
"""

from __future__ import annotations

import concurrent.futures
import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.sources.catalog import Lakehouse

TextModel = Callable[[pd.Series], pd.Series]

# Prompt prefixes of the model-enriched gold tables; the description follows directly.
ALLERGY_SUMMARY_PROMPT = "Write a short data catalog definition in 21 words max. No medical explanation, no paragraphs: "
CONDITION_MEANING_PROMPT = "Return exactly ONE short English phrase (max 12 words). No punctuation. No explanation. Define condition: "
MEDICATION_MEANING_PROMPT = "Return exactly ONE short English phrase (max 12 words). No punctuation. No explanation. Define medication use: "
OBSERVATION_MEANING_PROMPT = "Return exactly ONE short English phrase (max 12 words). No punctuation. No explanation. Define observation: "

# Prompt for one column description, and the text used when the model fails.
COLUMN_PROMPT = (
    "Write a 1-sentence professional description for the healthcare database column '{column}' "
    "in the table '{table}'. Focus on clinical data quality."
)
FALLBACK_COMMENT = "Healthcare attribute {column} (Auto-fallback due to: {error})"
CALL_TIMEOUT_SECONDS = 10.0
# Prompts handed to the model at a time; their replies are saved together.
PROMPTS_PER_CALL = 50


def prompt_column(prefix: str, value: Column) -> Column:
    """The prompt for a value: ``prefix`` followed directly by the value; NULL stays NULL."""
    return F.concat(F.lit(prefix), value)


class SavedReplies:
    """Replies to one part of the values, kept in shared storage so that a retried task finds them.

    ``folder`` lies on a file system that both Spark and pyarrow can open.
    """

    def __init__(self, folder: str, part: int):
        self.store, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
        self.part, self.folder = part, f"{root}/part-{part}"
        self.store.create_dir(self.folder)
        self.known: dict = {}
        for file in self.store.get_file_info(fs.FileSelector(self.folder)):
            if file.path.endswith(".json"):
                with self.store.open_input_stream(file.path) as stream:
                    self.known |= json.loads(stream.read())

    def claim(self, key: str) -> bool:
        """Mark a key before its one call is made; False if any attempt of the task has marked it already."""
        path = f"{self.folder}/{hashlib.sha256(key.encode('utf-8')).hexdigest()}.asked"
        if self.store.get_file_info(path).type != fs.FileType.NotFound:
            return False
        with self.store.open_output_stream(path) as stream:
            stream.write(b"")
        return True

    def add(self, replies: dict) -> None:
        """Save replies under a new name, which they get only once they are complete."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        with self.store.open_output_stream(path) as stream:
            stream.write(json.dumps(replies).encode("utf-8"))
        self.store.move(path, f"{path}.json")
        self.known |= replies


def reply_batches(model: TextModel, saved_folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        saved = None
        for pdf in batches:
            if pdf.empty:
                continue
            saved = saved or SavedReplies(saved_folder, pdf["_part"].iloc[0])
            new = pdf[~pdf["_value"].isin(list(saved.known))]
            for start in range(0, len(new), PROMPTS_PER_CALL):
                asked = new.iloc[start : start + PROMPTS_PER_CALL]
                replies = model(asked["_prompt"].reset_index(drop=True))
                saved.add({v: None if pd.isna(r) else str(r) for v, r in zip(asked["_value"], replies, strict=True)})
            yield pd.DataFrame({"_value": pdf["_value"], "_reply": [saved.known[v] for v in pdf["_value"]]})

    return run


def store_replies(df: DataFrame, column: str, prefix: str, model: TextModel, store_path: str, callers: int = 32) -> DataFrame:
    """Call the model once per distinct non-NULL value of ``column`` and store ``(_value, _reply)``.

    The values are spread over ``callers`` tasks: they are few bytes, but every call takes time.
    """
    c = col_ci(df, column).cast("string")
    distinct_values = df.where(c.isNotNull()).select(c.alias("_value")).distinct()
    prompts = (
        distinct_values.repartition(callers, "_value")
        .withColumn("_prompt", prompt_column(prefix, F.col("_value")))
        .withColumn("_part", F.spark_partition_id())
    )
    replies = prompts.mapInPandas(reply_batches(model, f"{store_path}_calls"), "_value string, _reply string")
    replies.write.mode("errorifexists").parquet(store_path)
    return df.sparkSession.read.parquet(store_path)


def text_enrich(df: DataFrame, column: str, prefix: str, model: TextModel, out: str, store_path: str) -> DataFrame:
    """Every row of ``df`` plus ``out`` = the model's reply to ``prefix + value``.

    One output row per input row; NULL values get NULL and cause no call; equal
    (byte-equal) values share one reply.
    """
    replies = store_replies(df, column, prefix, model, store_path)
    c = col_ci(df, column)
    joined = df.join(replies, c.cast("string") == replies["_value"], "left")
    return joined.select(*[df[x] for x in df.columns], replies["_reply"].alias(out))


def enrich_descriptions(df: DataFrame, prefix: str, model: TextModel, out: str, store_path: str) -> DataFrame:
    """``(description, out)`` for every row: the DESCRIPTION column with its reply."""
    desc = col_ci(df, "DESCRIPTION")
    enriched = text_enrich(df.select(desc.alias("description")), "description", prefix, model, out, store_path)
    return enriched.select("description", out)


def reply_store(spark: SparkSession, lake: Lakehouse, name: str) -> str:
    """A fresh folder for one run's stored replies."""
    return f"{lake.root}/replies/{name}/{uuid.uuid4().hex}"


# -- column documentation -------------------------------------------------------------

def column_inventory(lake: Lakehouse, layer: str = "silver", tables: list[str] | None = None) -> DataFrame:
    """``(table_name, column_name, data_type)`` of every table in a layer (or the listed ones), from the catalog.

    Columns whose name is empty or starts with ``_`` are left out.
    """
    rows = [
        (t, c, d)
        for t, c, d in lake.list_columns(layer)
        if c and not c.startswith("_") and (tables is None or t in tables)
    ]
    return lake.spark.createDataFrame(rows, "table_name string, column_name string, data_type string")


def _describe_batches(model: TextModel, timeout: float, pause: float, saved_folder: str):
    def describe(table: str, column: str) -> tuple[str, bool]:
        """The model's sentence or the fallback text, and whether it is the latter."""
        prompt = COLUMN_PROMPT.format(column=column, table=table)
        caller = concurrent.futures.ThreadPoolExecutor(max_workers=1)
        try:
            reply = caller.submit(lambda: pd.Series(model(pd.Series([prompt]))).iloc[0]).result(timeout=timeout)
            if reply is None:
                raise ValueError("model gave no reply")
            return str(reply), False
        except concurrent.futures.TimeoutError:
            return FALLBACK_COMMENT.format(column=column, error=f"timed out after {timeout:g} s"[:50]), True
        except Exception as exc:
            return FALLBACK_COMMENT.format(column=column, error=str(exc)[:50]), True
        finally:
            caller.shutdown(wait=False, cancel_futures=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        saved = None
        for pdf in batches:
            if pdf.empty:
                continue
            saved = saved or SavedReplies(saved_folder, pdf["_part"].iloc[0])
            rows = []
            for table, column in zip(pdf["table_name"], pdf["column_name"], strict=True):
                key = f"{table}\n{column}"
                if key not in saved.known and saved.claim(key):
                    saved.add({key: describe(table, column)})
                    time.sleep(pause)
                elif key not in saved.known:
                    saved.add({key: (FALLBACK_COMMENT.format(column=column, error="the reply was lost"), True)})
                rows.append((table, column, *saved.known[key]))
            yield pd.DataFrame(rows, columns=["table_name", "column_name", "comment", "is_fallback"])

    return run


def column_descriptions(
    inventory: DataFrame,
    model: TextModel,
    store_path: str,
    timeout: float = CALL_TIMEOUT_SECONDS,
    pause: float = 0.0,
    callers: int = 4,
) -> DataFrame:
    """One generated sentence per inventory row, stored before it is returned.

    A call that fails or runs past ``timeout`` seconds gives the fallback text
    and ``is_fallback = true``. So does a call whose task was lost before it could save the reply: no column is asked
    about twice. At most ``callers`` tasks call the model at once,
    each pausing ``pause`` seconds after a call, which bounds the request rate.
    """
    spread = inventory.select("table_name", "column_name").repartition(callers, "table_name", "column_name")
    spread = spread.withColumn("_part", F.spark_partition_id())
    described = spread.mapInPandas(
        _describe_batches(model, timeout, pause, f"{store_path}_calls"),
        "table_name string, column_name string, comment string, is_fallback boolean",
    )
    described.write.mode("errorifexists").parquet(store_path)
    return inventory.sparkSession.read.parquet(store_path)


def apply_column_comments(lake: Lakehouse, descriptions: DataFrame, layer: str = "silver") -> DataFrame:
    """Store each description as a column comment; one failure does not stop the rest.

    The text is bound as a statement parameter, so quotes, backslashes and
    Unicode are stored unchanged. The catalog takes one column per statement,
    so the driver issues the statements; only ``(table, column, comment)``
    rows - one per catalog column - are brought to it.
    """
    spark = lake.spark
    results = []
    for row in descriptions.select("table_name", "column_name", "comment").toLocalIterator():
        status = "ok"
        try:
            lake.set_column_comment(layer, row.table_name, row.column_name, row.comment)
        except Exception:
            status = "error"
        results.append((row.table_name, row.column_name, status))
    return spark.createDataFrame(results, "table_name string, column_name string, status string")


def stored_column_comments(lake: Lakehouse, layer: str = "silver") -> DataFrame:
    """``(table_name, column_name, comment)`` as the catalog now holds them."""
    rows = []
    for t in lake.spark.catalog.listTables(layer):
        if t.tableType == "VIEW" or t.isTemporary:
            continue
        for c in lake.spark.catalog.listColumns(f"{layer}.{t.name}"):
            rows.append((t.name, c.name, c.description))
    return lake.spark.createDataFrame(rows, "table_name string, column_name string, comment string")
