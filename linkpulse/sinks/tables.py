"""Idempotent table writers: every write replaces exactly the folder it owns.

A job that is retried, or a micro-batch that is replayed after a failure,
writes the same rows to the same folder again, so nothing is doubled.  Tables
that grow by batch keep one folder per batch (``batch_id=N``); tables that are
replaced keep one folder per version (``version=N``), so a run can read the
previous version while it writes the next one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.functions.time import utc_day

# Click logs are mostly text; this takes about a third less room than the default.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path`` with ``df`` (Parquet)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_click_log(clicks: DataFrame, path: str, gather: bool = True) -> None:
    """Write enriched clicks, partitioned by UTC day of the click time.

    Null fields are written as nulls.  The day partitions let later jobs read
    only the days they need.  Rows of a day meet in few tasks, so a day is few files; the planner splits large days.
    Without ``gather`` each task writes its own rows, which moves none of them but gives a day a file from each task.
    """
    days = clicks.withColumn("day", utc_day(F.col("timestamp")))
    write_table(days.hint("rebalance", F.col("day")) if gather else days, path, ["day"])


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's rows in a batch-partitioned table."""
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def version_path(root: str, version: int | str) -> str:
    """Folder of one version of a versioned table."""
    return f"{root.rstrip('/')}/version={version}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the rows of one micro-batch."""
    write_table(df, batch_path(root, batch_id))


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a table written by these writers, optionally reduced to ``columns``."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def replace_upsert(staging: DataFrame, current: DataFrame | None, key: str = "short_id") -> DataFrame:
    """Upsert by replacement: staged rows replace current rows with the same key.

    Applying the same staging rows once or many times gives the same table.
    """
    if current is None:
        return staging
    kept = current.join(staging.select(key), key, "left_anti")
    return kept.unionByName(staging)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that ``write_batch`` wrote below ``root``, with their ``batch_id``: compacted ones, and those of later batches."""
    rows = spark.read.parquet(root)
    try:
        compacted = spark.read.parquet(compacted_path(root))
    except AnalysisException:
        return rows
    upto = compacted.agg(F.max("upto")).first()[0]
    return compacted.where(F.col("upto") == upto).drop("upto").unionByName(rows.where(F.col("batch_id") > upto))


def compacted_path(root: str) -> str:
    return f"{root.rstrip('/')}_compacted"


def upsert_batch(df: DataFrame, root: str, batch_id: int, key: str = "short_id", compact_every: int = 50) -> None:
    """Write one micro-batch of a table that is kept by replacement of rows, for ``read_upserted``.

    Every ``compact_every`` batches, the newest row of each key goes to a table of its own beside ``root``; readers take that and the
    batches since, so reading costs the same however many batches there were.  Batches that are no longer read stay where they are.
    """
    write_batch(df, root, batch_id)
    if (batch_id + 1) % compact_every == 0:
        staged = staged_rows(df.sparkSession, root).where(F.col("batch_id") <= batch_id)
        newest = staged.groupBy(key).agg(F.max_by(F.struct(*staged.columns), "batch_id").alias("row")).select("row.*")
        write_table(newest, f"{compacted_path(root)}/upto={int(batch_id)}")


def read_upserted(base: DataFrame, root: str, key: str = "short_id") -> DataFrame:
    """``base`` with each row replaced by the newest one of its key that was written below ``root``.

    A table kept this way costs each batch only its own rows; readers merge what ``upsert_batch`` has not compacted yet.
    """
    staged = staged_rows(base.sparkSession, root)
    newest = staged.groupBy(key).agg(F.max_by(F.struct(*base.columns), "batch_id").alias("row")).select("row.*")
    return replace_upsert(newest, base, key)


def postgres_upsert_sql(target: str, staging: str, key: str = "short_id",
                        columns: Sequence[str] = ("count", "countries", "referers"),
                        json_columns: Sequence[str] = ("countries", "referers")) -> str:
    """One set-based statement that upserts a staging table into a PostgreSQL target.

    Staged rows hold absolute totals, so the update replaces values; replaying
    it is harmless.  JSON text columns are cast to ``jsonb``.
    """
    def value(c):
        return f"s.{c}::jsonb" if c in json_columns else f"s.{c}"
    cols = [key, *columns]
    return (f"INSERT INTO {target} ({', '.join(cols)}) "
            f"SELECT s.{key}, {', '.join(value(c) for c in columns)} FROM {staging} s "
            f"ON CONFLICT ({key}) DO UPDATE SET "
            + ", ".join(f"{c} = EXCLUDED.{c}" for c in columns))


def merge_upsert_sql(target: str, staging: str, key: str = "short_id",
                     columns: Sequence[str] = ("count", "countries", "referers")) -> str:
    """A standard SQL ``MERGE`` that upserts a staging table by replacement."""
    cols = [key, *columns]
    return (f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
            f"WHEN MATCHED THEN UPDATE SET {', '.join(f'{c} = s.{c}' for c in columns)} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
            f"VALUES ({', '.join('s.' + c for c in cols)})")


def jdbc_upsert(staging: DataFrame, url: str, staging_table: str,
                execute_sql: Callable[[str], None], statement: str,
                properties: dict[str, str] | None = None, batch_size: int = 5000) -> None:
    """Write staging rows over JDBC from the executors, then run one upsert statement.

    ``staging`` must hold one row per key (absolute values).  The staging
    table is replaced on every call, so a retried call repeats the same
    upsert.  ``execute_sql`` runs a statement on the target database; it is
    supplied by the caller (a database client, or a JDBC connection it owns), and
    ``statement`` is the upsert in that database's dialect, such as ``postgres_upsert_sql``.
    """
    (staging.write.mode("overwrite")
     .option("batchsize", batch_size)
     .jdbc(url, staging_table, properties=properties or {}))
    execute_sql(statement)


def run_statement(spark: SparkSession, url: str, properties: dict[str, str], statement: str) -> None:
    """Run one SQL statement on a database, over a connection of Spark's driver process."""
    java = spark.sparkContext._jvm.java
    settings = java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    connection = java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()


def postgres_writer(url: str, table: str, properties: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch of totals to a PostgreSQL table keyed on ``short_id``, over a staging table ``<table>_staging``."""
    staging = f"{table}_staging"

    def write(rows: DataFrame, batch_id: int) -> None:
        jdbc_upsert(rows, url, staging, lambda statement: run_statement(rows.sparkSession, url, properties, statement),
                    postgres_upsert_sql(table, staging), properties)

    return write
