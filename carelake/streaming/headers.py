"""Schema versions of a CSV stream: the headers its files may have and the columns its table has.

The first run pins version 1. Later files may gain columns, but only after the wider header has been accepted as the
next version. A file with the header of any version is read by that header, so files of older versions still fit.
The table has the columns of all versions, later ones behind earlier ones, and a column keeps the type it came with.
"""

from __future__ import annotations

import csv
import json
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources import files
from carelake.sources.csv import READ_OPTIONS, csv_scan

CORRUPT = "_corrupt_record"
#: Headers read from storage at a time.
READERS = 16


class ChangedHeader(RuntimeError):
    """A file's header lacks, renames or reorders columns, so its values can't be assigned to the table's columns."""


class NewColumns(RuntimeError):
    """A file has columns that no accepted schema version has: ``columns`` names them, ``path`` the file."""

    def __init__(self, path: str, columns: list[str]):
        super().__init__(f"{path} has new columns {', '.join(columns)}; accept them to go on")
        self.path, self.columns = path, columns


def version_file(schema_file: str, version: int) -> str:
    return schema_file if version == 1 else f"{schema_file.removesuffix('.json')}-{version}.json"


def read_versions(spark: SparkSession, schema_file: str) -> list[T.StructType]:
    """The stored schema versions, each in the order of its header."""
    versions = []
    while files.exists(spark, path := version_file(schema_file, len(versions) + 1)):
        versions.append(T.StructType.fromJson(json.loads(files.read_text(spark, path))))
    return versions


def all_columns(versions: Iterable[T.StructType]) -> T.StructType:
    """The columns of all versions in the order in which they came up."""
    found = {field.name.lower(): field for version in reversed(list(versions)) for field in version.fields}
    order = dict.fromkeys(field.name.lower() for version in versions for field in version.fields)
    return T.StructType([found[name] for name in order])


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of a CSV file; none if it is empty."""
    return next(csv.reader([files.first_record(spark, path)]), [])


def _names(columns: Iterable[str]) -> list[str]:
    return [name.lower() for name in columns]


def version_of(path: str, header: list[str], versions: list[T.StructType]) -> int:
    """Which version has a file's header. Raises :class:`NewColumns` or :class:`ChangedHeader` if none has."""
    for number, version in enumerate(versions):
        if _names(header) == _names(version.names):
            return number
    known = _names(all_columns(versions).names)
    new = [name for name in header if name.lower() not in known]
    if new and not set(_names(versions[0].names)) - set(_names(header)):
        raise NewColumns(path, new)
    raise ChangedHeader(f"the header of {path} is {', '.join(header)}, which is not that of any accepted schema version")


def accept_header(spark: SparkSession, path: str, schema_file: str, types: T.StructType | None = None) -> T.StructType:
    """Store the header of the CSV file at ``path`` as the next schema version; returns the table's columns from now on.

    New columns get their type from ``types`` or, if it lacks them, from the file's text. Known columns keep theirs.
    """
    versions = read_versions(spark, schema_file)
    header = read_header(spark, path)
    try:
        version_of(path, header, versions)
        return all_columns(versions)
    except NewColumns as found:
        given = {f.name.lower(): f.dataType for f in types or []}
        if set(_names(found.columns)) - set(given):
            given = {f.name.lower(): f.dataType for f in csv_scan(spark, literal_path(path), multi_line=True).schema} | given
    given |= {f.name.lower(): f.dataType for f in all_columns(versions)}
    version = T.StructType([T.StructField(name, given[name.lower()], True) for name in header])
    files.write_text(spark, version_file(schema_file, len(versions) + 1), version.json())
    return all_columns([*versions, version])


def literal_path(path: str) -> str:
    """A path whose special characters stand for themselves, for Spark's readers."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def read_text_files(spark: SparkSession, paths: list[str], versions: list[T.StructType], multi_line: bool) -> list[tuple[T.StructType, DataFrame]]:
    """Files with every field as text, one frame for each schema version among them. All headers are checked first."""
    with ThreadPoolExecutor(READERS) as pool:
        headers = list(pool.map(lambda path: read_header(spark, path), paths))
    by_version: dict[int, list[str]] = {}
    for path, header in zip(paths, headers, strict=True):
        if header:
            by_version.setdefault(version_of(path, header, versions), []).append(literal_path(path))
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).option("columnNameOfCorruptRecord", CORRUPT)
    found = []
    for number, own in sorted(by_version.items()):
        text = T.StructType([T.StructField(name, T.StringType(), True) for name in [*versions[number].names, CORRUPT]])
        found.append((versions[number], reader.option("enforceSchema", "false").schema(text).csv(own)))
    return found
