"""Ad hoc Spark SQL queries over named DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


def run_query(
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a query that can reference `tables` by name and `parameters` as `:name`.

    Tables are exposed as CTEs, so no temporary views remain in the session and only query statements are accepted.
    This guards against mistakes but is not a security boundary: a query can read anything the session can.
    """
    spark = next(iter(tables.values())).sparkSession
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{query}\n)", args=dict(parameters or {}), **tables
    )
