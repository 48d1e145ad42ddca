"""Catalog materializations of models: views recomputed on read, tables rebuilt in full."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import table_dir


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist, optionally at a chosen folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` as a temporary view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as catalog table ``name``, replacing the table and its files; return it read back.

    A table has one folder below the shared folder, whichever session builds
    it, so a rebuild leaves no earlier copy behind. ``df`` must not read the
    table that it replaces.
    """
    spark = df.sparkSession
    if "." in name:
        ensure_database(spark, name.split(".", 1)[0], table_dir(spark, f"{name.split('.', 1)[0]}.db"))
    writer = df.write.mode("overwrite").format("parquet").option("path", table_dir(spark, name))
    writer = writer.option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
    return spark.table(name)


def shown_table(spark: SparkSession, name: str) -> str | None:
    """Which of its two stored tables the published ``name`` shows now; None before the first."""
    if not spark.catalog.tableExists(name):
        return None
    text = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}["View Text"]
    return next(t for t in (f"{name}_a", f"{name}_b") if re.search(rf"\b{re.escape(t)}\b", text))


def publish_table(df: DataFrame, name: str, query: str = "SELECT * FROM {stored}") -> DataFrame:
    """Show ``df`` under ``name`` from one moment to the next: readers find the rows before or after, never between.

    ``name`` is a view over one of two stored tables. The one not shown is
    written in full, then the view changes over, and the other is emptied.
    ``query`` is what the view says of the ``{stored}`` table.
    """
    spark = df.sparkSession
    new, old, shown = f"{name}_a", f"{name}_b", shown_table(spark, name)
    if shown == new:
        new, old = old, new
    stored = materialize_table(df, new)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(stored=new)}")
    if shown:
        materialize_table(stored.limit(0), old)
    return spark.table(name)


def _declared_alike(spark: SparkSession, name: str, schema, location: str) -> bool:
    """Whether the table exists with these columns over this folder."""
    if not spark.catalog.tableExists(name):
        return False
    facts = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    place = facts.get("Location", "").removeprefix("file:").rstrip("/")
    columns = {f.name: f.dataType.simpleString() for f in schema.fields}
    have = {f.name: f.dataType.simpleString() for f in spark.table(name).schema.fields}
    return place == location.removeprefix("file://").removeprefix("file:").rstrip("/") and have == columns


def register_external_table(spark: SparkSession, name: str, schema, location: str,
                            partition_cols: list[str]) -> DataFrame:
    """(Re)declare ``name`` over the Parquet folder ``location`` with an explicit schema.

    A table that already says the same only has its partitions refreshed, so
    its readers never find it missing or empty.
    """
    if "." in name:
        ensure_database(spark, name.split(".", 1)[0])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    if _declared_alike(spark, name, schema, location):
        spark.catalog.recoverPartitions(name)
        return spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(name)
    return spark.table(name)
