"""Order-insensitive comparison of a Spark result with a SQL statement.

The Spark result is written to Parquet and compared inside DuckDB with
``EXCEPT ALL`` in both directions, so repeated rows count.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("profile_history", "user_accounts", "speciality", "occupation", "study_objective", "exam")


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    return con


def compare(df: DataFrame, sql: str, con: duckdb.DuckDBPyConnection, scratch: str | None = None) -> dict[str, int]:
    """Counts of rows only in the Spark result, only in the SQL result, and
    in the SQL result overall."""
    out = Path(tempfile.mkdtemp(prefix="cmp-", dir=scratch)) / "result.parquet"
    df.write.parquet(str(out))
    cols = ", ".join(f'"{c}"' for c in df.columns)
    con.execute(f"CREATE OR REPLACE TEMP VIEW spark_result AS SELECT {cols} FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE sql_result AS SELECT {cols} FROM ({sql})")
    only_spark = con.execute("SELECT COUNT(*) FROM (SELECT * FROM spark_result EXCEPT ALL SELECT * FROM sql_result)").fetchall()[0][0]
    only_sql = con.execute("SELECT COUNT(*) FROM (SELECT * FROM sql_result EXCEPT ALL SELECT * FROM spark_result)").fetchall()[0][0]
    total = con.execute("SELECT COUNT(*) FROM sql_result").fetchall()[0][0]
    return {"only_spark": only_spark, "only_sql": only_sql, "sql_rows": total}
