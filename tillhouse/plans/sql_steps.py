"""Transforms and summaries written in Spark SQL instead of Python."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def sql_query(statement: str, **parameters: object) -> Callable[..., DataFrame]:
    """Build a summary query. ``statement`` references dependencies by table name and ``parameters`` as ``:name``.

    Tables are bound as CTEs scoped to this statement, so names cannot collide between concurrent queries.
    """
    escaped_sql = (
        statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )

    def query(**tables: DataFrame) -> DataFrame:
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        spark = next(iter(tables.values())).sparkSession
        return spark.sql(
            f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", parameters, **tables
        )

    return query


def sql_transform(
    statement: str, **parameters: object
) -> Callable[[DataFrame], DataFrame]:
    """A resource transform. ``statement`` reads the validated records from ``IDENTIFIER(:records)``, or ``records``."""
    query = sql_query(statement, records="records", **parameters)
    return lambda df: query(records=df)
