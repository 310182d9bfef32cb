"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB.

The SQL files in ``riskframe/sql`` state each result independently of the Spark
code; the comparison is a multiset comparison of whole rows, column names
included.  Runs on the sf0.01 tables and on the small table set with odd rows
(nulls, repeated rows and keys) when it is present beside them.
"""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import pytest

from riskframe import jobs
from tests.helpers import diff, duck_rows, spark_rows

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))


def _folders(data_root: str) -> list[str]:
    out = [os.path.join(data_root, "sf0.01")]
    odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_job_matches_reference_sql(spark, data_root, sql_file):
    job = getattr(jobs, sql_file.stem)
    for folder in _folders(data_root):
        got_df = job(spark, folder)
        cols, want = duck_rows(folder, sql_file.read_text())
        assert got_df.columns == cols, f"{folder}: columns {got_df.columns} != {cols}"
        got = spark_rows(got_df)
        assert Counter(got) == Counter(want), f"{folder}:\n" + diff(got, want)
