"""Helpers that build input tables and compare results."""

from __future__ import annotations

import contextlib
import datetime
import io
import itertools
import json
import random
import uuid
from collections.abc import Iterable, Iterator
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.reference_sql import load_reference_statements
from tillhouse.sources.landing import SCHEMAS, Landing

BASE_TIMESTAMP = datetime.datetime(2025, 1, 6, tzinfo=datetime.UTC)

_row_counter = itertools.count(1)


class LandingFolder(Landing):
    """A landing folder initialized with empty tables that tests can append to."""

    def __post_init__(self) -> None:
        super().__post_init__()
        for table_name in SCHEMAS:
            self.add(table_name, [])

    def add(self, table_name: str, rows: list[dict] | pa.Table) -> DataFrame:
        """Append the rows as a new Parquet file and return the full table."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        table = (
            rows.cast(schema)
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, schema)
        )
        folder = Path(self.folder, f"{table_name}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, which Spark ignores, so a running stream never reads a partial file.
        pq.write_table(table, folder / ".landing")
        (folder / ".landing").rename(folder / f"{uuid.uuid4().hex}.parquet")
        return self.table(table_name)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with shuffle records read per task, using an event log in ``folder``."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    records_per_task = []
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield records_per_task
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as lines:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, lines)
            if "Task Metrics" in event
        ]
    records_per_task += [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]


def make_timestamp(**offset: float) -> datetime.datetime:
    return BASE_TIMESTAMP + datetime.timedelta(**offset)


def _make_sequenced_row(**fields) -> dict:
    """Build a row with the next sequence number, usable as a source record or a change record."""
    sequence_no = next(_row_counter)
    return {
        "record_no": sequence_no,
        "change_no": sequence_no,
        "fetched_at": BASE_TIMESTAMP,
        "modified_at": BASE_TIMESTAMP,
        **fields,
    }


def make_cart(cart_id, user_id, *lines, **fields) -> dict:
    """Build a cart row. Each line is (product_id, quantity, price), or a product ID for one unit priced at 60."""
    line_items = [line if isinstance(line, tuple) else (line, 1, 60) for line in lines]
    products = [
        {"id": product_id, "quantity": quantity, "price": Decimal(price)}
        for product_id, quantity, price in line_items
    ]
    return _make_sequenced_row(
        **{
            "id": cart_id,
            "userid": user_id,
            "products": products,
            "created_at": BASE_TIMESTAMP,
            **fields,
        }
    )


def user(
    user_id, age=30, line="4 Vero Street", city="Tarn", code="01234", **fields
) -> dict:
    """Build a user row with a synthetic name and address."""
    address = {"address": line, "city": city, "postalcode": code}
    defaults = {"firstname": "Ila", "lastname": "Vost", "gender": "female"}
    return _make_sequenced_row(
        **{"id": user_id, "age": age, "address": address, **defaults, **fields}
    )


def product(product_id, price=60, category="tea", **fields) -> dict:
    attributes = {"title": "Pot", "category": category, "brand": "Joro", **fields}
    return _make_sequenced_row(
        id=product_id, price=None if price is None else Decimal(price), **attributes
    )


def make_raw_record(resource, payload, **fields) -> dict:
    """Build a raw record, serializing the payload to JSON unless it is a string or None."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return _make_sequenced_row(
        **{"resource_type": resource, "payload": text, "batch_id": 1, **fields}
    )


def make_api_page(resource, skip, items, pull=1, **fields) -> dict:
    request = {
        "page_id": next(_row_counter),
        "pull_id": pull,
        "resource_type": resource,
        "attempt": 1,
        "page_skip": skip,
    }
    return {
        **request,
        "http_status": 200,
        "body": json.dumps({resource: items}),
        "fetched_at": BASE_TIMESTAMP,
        **fields,
    }


def query(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a landing folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def read_shuffled_half(data_dir: str, table_name: str, split_index: int) -> pa.Table:
    """Return one half of a seeded random split of a table. Each half spans all dates, in random order."""
    rows = query(data_dir, f"FROM {table_name}")
    return rows.take(
        random.Random(4).sample(range(len(rows)), len(rows))[split_index::2]
    )


def run_reference_query(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query from the library and return its result."""
    return query(data_dir, load_reference_statements()[query_name])


def query_reference_tables(
    data_dir: str, statement: str, *reference_names: str
) -> list[tuple]:
    """Run a statement with the named reference queries available as CTEs and return the sorted rows."""
    ctes = ", ".join(
        f"{name} AS ({load_reference_statements()[name]})" for name in reference_names
    )
    return collect_rows(query(data_dir, f"WITH {ctes} {statement}"))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps in UTC."""
    table = _to_utc_table(result)
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values),
        key=lambda row: [(value is None, _to_sort_key(value)) for value in row],
    )


def assert_frames_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = _to_utc_table(actual), _to_utc_table(expected)
    columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert columns == expected_columns, f"{columns} != {expected_columns}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        approx_row = tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
        assert row == approx_row, f"{row} != {expected_row}"


def _to_utc_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    return pa.table(
        {
            name: (
                column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
            )
            for name, column in zip(table.column_names, table.columns)
        }
    )


def _to_sort_key(value: object) -> object:
    return repr(value) if isinstance(value, (list, dict)) else value
