"""Run the reference SQL for the corpus queries in DuckDB."""

import duckdb
import pyarrow as pa


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": "2"}) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(query).to_arrow_table()
