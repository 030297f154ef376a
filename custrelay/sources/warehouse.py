"""Loading frames into a warehouse table through a staging folder.

Rows are first written to a staging folder as Parquet, then loaded from there
in one write, so the warehouse sees a fixed snapshot even if the source
changes during the load.  The target is either a JDBC table or a table
folder (Parquet) that a catalog can register.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def stage(df: DataFrame, staging_dir: str) -> DataFrame:
    """Write ``df`` to a new folder under ``staging_dir`` and return the staged rows."""
    target = os.path.join(staging_dir, f"load-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def load(df: DataFrame, staging_dir: str, table: str, mode: str = "append",
         table_dir: str | None = None, jdbc_url: str | None = None,
         jdbc_properties: dict | None = None) -> None:
    """Copy ``df`` unchanged into warehouse table ``table``.

    ``mode`` is ``append`` (each run adds the whole frame again) or
    ``overwrite``.  With ``jdbc_url`` the staged rows are written over JDBC;
    otherwise into the table folder ``table_dir``, or as a catalog table
    named ``table`` when no folder is given.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    staged = stage(df, staging_dir)
    if jdbc_url is not None:
        staged.write.jdbc(jdbc_url, table, mode=mode, properties=jdbc_properties or {})
    elif table_dir is not None:
        staged.write.mode(mode).parquet(table_dir)
    else:
        staged.write.mode(mode).saveAsTable(table)


def replace_contents(df: DataFrame, table: str, new_dir: str) -> DataFrame:
    """Make ``df`` the contents of catalog table ``table`` and return the table.

    The rows are written to ``new_dir`` first. Only then is the table moved there,
    so that readers see either version whole; the old files stay.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(new_dir)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_dir}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)
