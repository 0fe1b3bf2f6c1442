"""Warehouse tables: catalog tables created on first use and appended to.

A dataset is a catalog database placed under a folder of the caller's choosing; a table is
created from the first batch's schema (optionally partitioned) and later batches are
appended by column name. Appends never rewrite stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def ensure_dataset(spark: SparkSession, dataset: str, location: str) -> None:
    """Create the database ``dataset`` at ``location`` when it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}` LOCATION '{location}'")


def warehouse_append(
    df: DataFrame,
    dataset: str,
    table: str,
    location: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append ``df`` to ``dataset.table``, creating dataset and table when absent."""
    spark = df.sparkSession
    ensure_dataset(spark, dataset, location)
    name = f"`{dataset}`.`{table}`"
    if spark.catalog.tableExists(f"{dataset}.{table}"):
        stored_cols = spark.table(name).columns
        df.select(*stored_cols).write.insertInto(name)
    else:
        writer = df.write.format("parquet").mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(name)
    return spark.table(name)
