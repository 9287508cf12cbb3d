"""A stored dictionary of what descriptions mean, written by a language model that is asked about each only once.

The dictionary is a table with ``table_name``, ``description``, ``meaning`` and ``first_run``, the run that first saw the
description. A run asks only about descriptions without a meaning: new ones, and those whose earlier call failed.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import col_ci
from carelake.operators.enrich import (
    ALLERGY_SUMMARY_PROMPT,
    CONDITION_MEANING_PROMPT,
    MEDICATION_MEANING_PROMPT,
    OBSERVATION_MEANING_PROMPT,
    SavedReplies,
    TextModel,
    reply_store,
)
from carelake.sources.catalog import Lakehouse

PROMPTS = {
    "allergies": ALLERGY_SUMMARY_PROMPT,
    "conditions": CONDITION_MEANING_PROMPT,
    "medications": MEDICATION_MEANING_PROMPT,
    "observations": OBSERVATION_MEANING_PROMPT,
}
#: Seconds between two calls of a run.
PAUSE = 0.5
#: Tasks that call the model at once where no pause is kept.
CALLERS = 32
#: Table property with the number of the last finished run.
LAST_RUN = "last_run"


def _ask(model: TextModel, saved_folder: str, pause: float):
    """Ask the model about one description at a time. A failed call gives NULL and is not saved."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        saved = None
        for batch in batches:
            replies = []
            for part, table, description in batch[["part", "table_name", "description"]].itertuples(index=False):
                saved = saved if saved and saved.part == part else SavedReplies(saved_folder, part)
                key = f"{table}\n{description}"
                if key not in saved.known:
                    try:
                        reply = pd.Series(model(pd.Series([PROMPTS[table] + description]))).iloc[0]
                    except Exception:
                        reply = None
                    if not pd.isna(reply):
                        saved.add({key: str(reply)})
                    time.sleep(pause)
                replies.append(saved.known.get(key))
            yield batch[["table_name", "description"]].assign(reply=pd.Series(replies, index=batch.index, dtype=object))

    return run


def refresh_meanings(
    lake: Lakehouse, tables: dict[str, DataFrame], model: TextModel, pause: float = PAUSE, layer: str = "gold", name: str = "meanings"
) -> DataFrame:
    """Extend the dictionary ``layer.name`` by the descriptions in ``tables`` and return it.

    ``tables`` are those of ``PROMPTS``. Descriptions are equal only byte for byte; NULL has no meaning. Stored meanings never change,
    whatever the model would say now. Replies are saved as they arrive: a run that repeats a stopped one finds them and
    goes on from there. The ``pause`` lies between any two calls of a run, so one task makes them all; without a
    pause they are spread.
    """
    spark = lake.spark
    if not lake.exists(layer, name):
        empty = spark.createDataFrame([], "table_name string, description string, meaning string, first_run int")
        lake.overwrite(empty, layer, name, comment="Meanings of descriptions, written by a language model", properties={LAST_RUN: "0"})
    number = int(lake.properties(layer, name)[LAST_RUN]) + 1
    known = lake.read(layer, name)
    seen = [df.select(F.lit(table).alias("table_name"), col_ci(df, "DESCRIPTION").alias("description")) for table, df in tables.items()]
    seen = reduce(DataFrame.union, seen).dropna().distinct()
    open_ones = seen.join(known.where("meaning IS NOT NULL"), ["table_name", "description"], "left_anti")
    callers = 1 if pause else CALLERS
    # A description's part does not depend on the run's tasks, so a repeated run looks for its reply in the right place.
    part = F.pmod(F.xxhash64("table_name", "description"), F.lit(CALLERS)).cast("int")
    asked = open_ones.withColumn("part", part).repartition(callers, "part").sortWithinPartitions("part")
    replies = asked.mapInPandas(_ask(model, f"{lake.root}/replies/{name}/run-{number}", pause), "table_name string, description string, reply string")
    stored = reply_store(spark, lake, name)
    replies.write.parquet(stored)
    merged = known.join(spark.read.parquet(stored), ["table_name", "description"], "full").select(
        "table_name", "description", F.coalesce("meaning", "reply").alias("meaning"), F.coalesce("first_run", F.lit(number)).alias("first_run")
    )
    return lake.overwrite(merged, layer, name, properties={LAST_RUN: str(number)})
