"""Layered tables in the session catalog: bronze, silver and gold schemas.

Each layer is a catalog schema whose files live under one root folder on shared
storage. Tables are Parquet. Writes replace a table safely: the new result is
written as a staging table first, so a failing computation leaves the old table
readable with its comment and properties; only a successful write is swapped in.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carelake.session import shared_dir

LAYERS = ("bronze", "silver", "gold")


def quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def sql_string(text: str) -> str:
    """A SQL string literal for ``text`` with quotes and backslashes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Lakehouse:
    """The layered catalog rooted at ``root`` (a folder every executor can reach)."""

    spark: SparkSession
    root: str

    @staticmethod
    def for_session(spark: SparkSession, name: str = "lakehouse") -> "Lakehouse":
        """The lakehouse under the session's shared folder (``spark.checkpoint.dir``).

        With a persistent catalog (Hive metastore) the root is stable, so the
        catalog and the files stay in step across applications. With the
        in-memory catalog, tables live only as long as the application, so the
        root is per application: a later application never finds table
        folders that its own catalog does not know.
        """
        root = f"{shared_dir(spark)}/{name}"
        if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
            root = f"{root}/{spark.sparkContext.applicationId}"
        return Lakehouse(spark, root)

    # -- layers ------------------------------------------------------------
    def ensure_layer(self, layer: str) -> None:
        """Create the layer's schema when it is missing."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION {sql_string(self.root + '/' + layer)}")

    def qualified(self, layer: str, name: str) -> str:
        return f"{layer}.{name}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.table(self.qualified(layer, name))

    # -- metadata ----------------------------------------------------------
    def comment(self, layer: str, name: str) -> str | None:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(self.qualified(layer, name))}").collect()
        for r in rows:
            if r["col_name"] == "Comment":
                return r["data_type"]
        return None

    def properties(self, layer: str, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {quote_name(self.qualified(layer, name))}").collect()
        return {r["key"]: r["value"] for r in rows if not r["key"].startswith(("spark.", "transient_"))}

    def column_comments(self, layer: str, name: str) -> dict[str, str]:
        """Column comments, read from the table schema's field metadata."""
        fields = self.read(layer, name).schema.fields
        return {f.name: f.metadata["comment"] for f in fields if f.metadata.get("comment")}

    def set_column_comment(self, layer: str, name: str, column: str, comment: str) -> None:
        """Set one column comment; the text is bound as a parameter, so it is stored unchanged."""
        col = "`" + column.replace("`", "``") + "`"
        self.spark.sql(f"ALTER TABLE {quote_name(self.qualified(layer, name))} ALTER COLUMN {col} COMMENT :c", args={"c": comment})

    def set_comment(self, layer: str, name: str, comment: str) -> None:
        self.spark.sql(f"COMMENT ON TABLE {quote_name(self.qualified(layer, name))} IS {sql_string(comment)}")

    def set_properties(self, layer: str, name: str, props: dict[str, str]) -> None:
        if not props:
            return
        body = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
        self.spark.sql(f"ALTER TABLE {quote_name(self.qualified(layer, name))} SET TBLPROPERTIES ({body})")

    # -- writes ------------------------------------------------------------
    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        comment: str | None = None,
        properties: dict[str, str] | None = None,
        bucket_by: tuple[int, list[str]] | None = None,
    ) -> DataFrame:
        """Replace a table's rows and schema; a rerun never adds duplicates.

        The result is written to a staging table first. If that write fails the
        staging table is dropped and the old table stays as it was. On success the
        staging table gets the old table's comment, properties and column comments
        (of columns that still exist; ``comment`` and ``properties`` given here take
        precedence). Then the old table is renamed aside, the staging table takes
        its name and the old one is dropped; if the swap fails, the old table gets
        its name back. Readers may see no table between the two renames.

        ``bucket_by=(n, columns)`` writes a bucketed, sorted table: later joins and
        aggregations on those columns between tables bucketed the same way need
        no shuffle. Choose ``n`` for the data size; each writing task produces up
        to ``n`` files.
        """
        self.ensure_layer(layer)
        target = self.qualified(layer, name)
        staging = self.qualified(layer, f"{name}__staging_{uuid.uuid4().hex[:12]}")
        writer = df.write.format("parquet").mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            n, cols = bucket_by
            writer = writer.bucketBy(n, *cols).sortBy(*cols)
        try:
            writer.saveAsTable(staging)
        except Exception:
            self.spark.sql(f"DROP TABLE IF EXISTS {quote_name(staging)}")
            raise
        old_comment, props, column_comments = None, {}, {}
        if self.spark.catalog.tableExists(target):
            old_comment, props = self.comment(layer, name), self.properties(layer, name)
            column_comments = self.column_comments(layer, name)
        comment = comment if comment is not None else old_comment
        props = {**props, **(properties or {})}
        fresh = staging.split(".")[-1]
        if comment:
            self.set_comment(layer, fresh, comment)
        self.set_properties(layer, fresh, props)
        kept = set(df.columns)
        for column, text in column_comments.items():
            if column in kept:
                self.set_column_comment(layer, fresh, column, text)
        self._swap(staging, target)
        return self.read(layer, name)

    def _swap(self, staging: str, target: str) -> None:
        """Give ``target``'s name to ``staging`` and drop the old table, or leave the old one as it was."""

        def rename(old: str, new: str) -> None:
            self.spark.sql(f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(new)}")

        aside = staging.replace("__staging_", "__replaced_") if self.spark.catalog.tableExists(target) else None
        try:
            if aside:
                rename(target, aside)
            rename(staging, target)
        except Exception:
            if aside and self.spark.catalog.tableExists(aside):
                rename(aside, target)
            self.spark.sql(f"DROP TABLE IF EXISTS {quote_name(staging)}")
            raise
        if aside:
            self.spark.sql(f"DROP TABLE IF EXISTS {quote_name(aside)}")

    def recover(self, layer: str, name: str) -> list[str]:
        """Put right what a replacement left that was killed midway; returns the other copies of the table it left.

        A table that lost its name gets it back. Tables under other names stay: they may hold rows that were replaced.
        """
        if not self.spark.catalog.databaseExists(layer):
            return []
        listed = self.spark.sql(f"SHOW TABLES IN {quote_name(layer)} LIKE {sql_string(name + '__*')}").collect()
        found = sorted(t.tableName for t in listed if t.tableName.startswith((f"{name}__staging_", f"{name}__replaced_")))
        aside = [copy for copy in found if "__replaced_" in copy]
        if aside and not self.exists(layer, name):
            self.spark.sql(f"ALTER TABLE {quote_name(self.qualified(layer, aside[-1]))} RENAME TO {quote_name(self.qualified(layer, name))}")
            found.remove(aside[-1])
        return found

    def publish(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        comment: str | None = None,
        quality: str | None = None,
        bucket_by: tuple[int, list[str]] | None = None,
    ) -> DataFrame:
        """Materialize a result in a layer with a comment and, when given, a ``quality`` property."""
        props = {"quality": quality} if quality else None
        return self.overwrite(df, layer, name, comment=comment, properties=props, bucket_by=bucket_by)

    def publish_view(self, layer: str, name: str, query: str, comment: str | None = None) -> DataFrame:
        """Store a query as a view; it is evaluated again on every read."""
        self.ensure_layer(layer)
        clause = f" COMMENT {sql_string(comment)}" if comment else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote_name(self.qualified(layer, name))}{clause} AS {query}")
        return self.read(layer, name)

    def register_external(self, layer: str, name: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Expose files already written at ``path`` as a catalog table (no copy)."""
        self.ensure_layer(layer)
        self.spark.sql(f"DROP TABLE IF EXISTS {quote_name(self.qualified(layer, name))}")
        self.spark.sql(f"CREATE TABLE {quote_name(self.qualified(layer, name))} USING {fmt} LOCATION {sql_string(path)}")
        return self.read(layer, name)

    def list_columns(self, layer: str) -> list[tuple[str, str, str]]:
        """``(table, column, type)`` for every table of a layer, from the catalog."""
        out = []
        for t in self.spark.catalog.listTables(layer):
            if t.tableType == "VIEW" or t.isTemporary:
                continue
            for c in self.spark.catalog.listColumns(f"{layer}.{t.name}"):
                out.append((t.name, c.name, c.dataType))
        return out


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over named DataFrames without leaving session-wide view names behind.

    ``query`` refers to each frame as ``{name}``.
    """
    return spark.sql(query, **frames)
