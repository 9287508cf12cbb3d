"""Raw extracts stored as one Parquet file (or folder) per entity."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# The health-record entities the jobs read, one raw table each.
HEALTH_TABLES = (
    "patients",
    "encounters",
    "claims",
    "claims_transactions",
    "conditions",
    "allergies",
    "observations",
    "imaging_studies",
    "medications",
)

# The reader-group table used by the column masks.
GROUP_MEMBERS = "group_members"


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(raw_path(source_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_raw_optional(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """Read a raw table, or give None when it does not exist. Other read errors propagate."""
    path = raw_path(source_dir, name)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_many(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """Open several raw tables at once; each open lists files and reads a footer on the driver."""
    names = list(dict.fromkeys(names))
    with ThreadPoolExecutor(max_workers=min(8, max(1, len(names)))) as pool:
        frames = list(pool.map(lambda n: read_raw(spark, source_dir, n), names))
    return dict(zip(names, frames))
