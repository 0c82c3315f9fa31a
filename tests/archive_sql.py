"""Runs the library's SQL statements in DuckDB over a folder of tables."""

import duckdb

from tickwise.plans.statements import sql_statement

ARCHIVE_TABLES = ["price_files", "price_rows", "score_requests", "model_registry"]


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ARCHIVE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def run_statement(tables_dir: str, name: str):
    """The SQL statement ``name`` over the tables in ``tables_dir``, as Arrow."""
    return duck_connection(tables_dir).sql(sql_statement(name)).to_arrow_table()
