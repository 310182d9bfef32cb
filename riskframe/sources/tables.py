"""Readers for the register tables.

A *table folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files).  Each reader conforms the scan to the table's
fixed schema; the projection is a plain ``select``, so Parquet column pruning and
filter pushdown still apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.schema import (
    ACCOUNT_CHANGE_SCHEMA,
    ACCOUNT_SCHEMA,
    APPETITE_SCHEMA,
    CHANGE_SCHEMA,
    MATRIX_SCHEMA,
    OPTIONAL_RISK_COLUMNS,
    REGISTER_SCHEMA,
    RISK_SCHEMA,
    UPLOAD_SCHEMA,
    conform_schema,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType | None = None,
    optional: frozenset[str] = frozenset(),
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; conform it to ``schema`` when given."""
    df = spark.read.parquet(table_path(folder, name))
    return conform_schema(df, schema, optional) if schema is not None else df


def read_risks(spark: SparkSession, folder: str, conform: bool = True) -> DataFrame:
    """risk_data: one row per risk, current state. ``conform=False`` keeps the raw columns."""
    return read_table(spark, folder, "risk_data", RISK_SCHEMA if conform else None, OPTIONAL_RISK_COLUMNS)


def read_register(spark: SparkSession, folder: str) -> DataFrame:
    """risk_register: the stored register (14 columns, no key)."""
    return read_table(spark, folder, "risk_register", REGISTER_SCHEMA)


def read_upload(spark: SparkSession, folder: str) -> DataFrame:
    """risk_upload: spreadsheet lines waiting to be loaded, dates still as typed text."""
    return read_table(spark, folder, "risk_upload", UPLOAD_SCHEMA)


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """risk_changes: the log of submitted risk changes."""
    return read_table(spark, folder, "risk_changes", CHANGE_SCHEMA)


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accounts", ACCOUNT_SCHEMA)


def read_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "account_changes", ACCOUNT_CHANGE_SCHEMA)


def read_appetite(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "appetite", APPETITE_SCHEMA)


def read_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_matrix", MATRIX_SCHEMA)
