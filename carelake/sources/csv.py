"""Headered CSV files: scanning, folder loads and writing.

Reads keep text exactly: leading and trailing spaces stay, a doubled quote inside
a quoted field is one quote, a quoted empty field is an empty string and only an unquoted empty field is NULL. Files are read
splittably unless ``multi_line`` is set for values that contain line breaks.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import ident
from carelake.sources.catalog import Lakehouse

# Marker that never occurs in data, so an empty quoted field is read as ''.
NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DAY = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
#: What text of a type looks like. Casts alone would also take "5d" as a number or "10:30" as a time of today.
TEXT_FORMS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity",
    "date": _DAY,
    "timestamp": _DAY + "([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?",
}

TYPE_BITS = {name: 1 << k for k, name in enumerate(TEXT_FORMS)}
#: Rows in which types are looked for first.
FIRST_ROWS = 1000


def typed_text(column: str, data_type: str) -> str:
    """SQL for the value of a text column (a quoted name) in a type; NULL if the text does not fit. Outer blanks are ignored."""
    value = f"try_cast({column} AS {data_type})"
    form = TEXT_FORMS.get(data_type)
    return f"CASE WHEN {column} RLIKE '^ *({form}) *$' THEN {value} END" if form else value


def _misfits(text: DataFrame, kinds: dict[str, list[str]]) -> dict[str, int | None]:
    """The types that some value of a column does not fit, as bits; None without values. ``kinds`` names those to try."""
    numbers, days = TYPE_BITS["int"] | TYPE_BITS["bigint"] | TYPE_BITS["double"], TYPE_BITS["date"] | TYPE_BITS["timestamp"]
    unfit = {
        "int": days,
        "bigint": days | TYPE_BITS["int"],
        "double": days | TYPE_BITS["int"] | TYPE_BITS["bigint"],
        "date": numbers,
        "timestamp": numbers | TYPE_BITS["date"],
    }
    found = []
    for k, (name, tried) in enumerate(kinds.items()):
        column = ident(name)
        cases = " ".join(f"WHEN {typed_text(column, kind)} IS NOT NULL THEN {unfit[kind]}" for kind in tried)
        found.append(f"bit_or(CASE WHEN trim({column}) = '' OR {column} IS NULL THEN NULL {cases} ELSE {numbers | days} END) AS _{k}")
    return dict(zip(kinds, text.selectExpr(*found).first(), strict=True)) if found else {}


def infer_types(text: DataFrame) -> dict[str, str]:
    """The first type of TEXT_FORMS that fits every non-empty value of each text column, else string.

    One value is enough to rule a type out, so the first rows settle most columns: they are string, or one type is left
    to try. One aggregate then checks the types that are left against all rows.
    """
    left = {name: list(TEXT_FORMS) for name in text.columns}
    for rows in (text.limit(FIRST_ROWS), text):
        misfits = _misfits(rows, {name: kinds for name, kinds in left.items() if kinds})
        left |= {name: [kind for kind in left[name] if not (bits or 0) & TYPE_BITS[kind]] for name, bits in misfits.items()}
    # A column without any value fits every type; it stays text.
    return {name: kinds[0] if kinds and misfits[name] is not None else "string" for name, kinds in left.items()}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read headered CSV; without a schema, column types are inferred from the text.

    Inference picks the narrowest type that fits every non-empty value: int,
    bigint, double, date, timestamp, else string. Inference reads the data once
    more; give a pinned ``schema`` to avoid it.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", "false").csv(path)
    text = reader.csv(path)
    kinds = infer_types(text)
    # Every value has the form of its column's type by now, so it need not be looked at again.
    return text.selectExpr(*[f"try_cast({ident(c)} AS {kind}) AS {ident(c)}" if kind != "string" else ident(c) for c, kind in kinds.items()])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = 0) -> None:
    """Write headered CSV that :func:`csv_scan` reads back unchanged, in files of at most ``rows_per_file`` rows (0: any number)."""
    df.write.mode(mode).options(**WRITE_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def list_files(spark: SparkSession, folder: str, folders: bool = False) -> list[tuple[str, str]]:
    """``(name, path)`` of the top-level files in a folder (names only; no data is read).

    ``folders`` adds its folders, but not hidden ones, whose names begin with ``_`` or a dot.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [(s.getPath().getName(), s.getPath().toString(), s.isFile()) for s in fs.listStatus(root)]
    return sorted((name, path) for name, path, is_file in found if is_file or folders and name[0] not in "_.")


def csv_table_name(file_name: str) -> str | None:
    """Table name for a file ending exactly in ``.csv``: the lower-cased stem; else None."""
    if not file_name.endswith(".csv"):
        return None
    return file_name[: -len(".csv")].lower()


def csv_folder_load(
    spark: SparkSession, folder: str, lake: Lakehouse, layer: str = "bronze", parallel: int = 4, multi_line: bool = False, folders: bool = False
) -> DataFrame:
    """Load each top-level ``*.csv`` file of a folder into ``layer.<stem>``, replacing the old table.

    The suffix is case-sensitive and other files are skipped. Every table is
    written through the lakehouse's safe overwrite, so a failed load leaves the
    previous table readable. Up to ``parallel`` files load as concurrent Spark
    jobs; a failure is raised once the others have finished. Set ``multi_line`` for
    files whose quoted values hold line breaks. With ``folders``, a folder named like
    a file is one table too, made of the CSV files in it, as Spark writes large tables.
    Returns ``(table_name, rows)`` per loaded table.
    """
    targets = [(table, path) for name, path in list_files(spark, folder, folders) if (table := csv_table_name(name)) is not None]
    if not targets:
        return spark.createDataFrame([], "table_name string, rows bigint")
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(targets)))) as pool:
        futures = [pool.submit(lambda t=t, p=p: lake.overwrite(csv_scan(spark, p, multi_line=multi_line), layer, t)) for t, p in targets]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    parts = [
        lake.read(layer, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t, _ in targets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
