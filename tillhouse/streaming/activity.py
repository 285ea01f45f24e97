"""Streaming queries for cart activity: deduplication, quick edits and sessionization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from tillhouse.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    time_bucket,
)
from tillhouse.session import cached
from tillhouse.shop.records import cart_value, valid_carts
from tillhouse.storage.batch_tables import UpsertTable
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.stream import Stream, deduplicate_stream

SESSION_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, cart_count bigint, total_amount decimal(38,2)"

# Number of salt values used to spread carts with the same ID and time bucket across tasks.
LANES = 4

# Number of time buckets per edit window. More buckets replicate each change more often;
# fewer buckets compare it with more carts of a hot key.
SLOTS_PER_SPAN = 2


def distinct_carts(carts: DataFrame, warehouse: Warehouse) -> Stream:
    """Append carts deduplicated by content. The state stores a SHA-256 digest per cart instead of its line items."""
    cart_json = to_json(struct("id", "userid", unix_micros("created_at"), "products"))
    hashed_carts = carts.filter(col("id").isNotNull()).select(
        col("id").alias("cart_id"),
        col("userid").alias("user_id"),
        "created_at",
        array_size("products").alias("line_count"),
        "products",
        unhex(sha2(cart_json, 256)).alias("digest"),
    )
    return _build_append_stream(
        deduplicate_stream(hashed_carts, "digest").drop("digest"),
        warehouse,
        "distinct_carts",
    )


def quick_edits(
    carts: DataFrame, changes: DataFrame, warehouse: Warehouse, within_hours: int = 1
) -> Stream:
    """Append the changes made to a cart within ``within_hours`` of its purchase; either side may arrive first.

    Both streams are deduplicated and then joined on ID and time bucket, so an ID that is reused all year
    is distributed across the cluster. Carts are salted by assigning each to its own bucket or one just before
    it. Adjacent buckets thus share most salted keys, and a change is replicated only once per shared key.
    """
    window_micros = within_hours * MICROS_PER_HOUR
    dated_carts = carts.select("record_no", "id", "userid", "created_at").dropna(
        subset=["id", "created_at"]
    )
    purchases = deduplicate_stream(dated_carts, "record_no").withColumnRenamed(
        "id", "cart_id"
    )
    edits = deduplicate_stream(
        changes.select("change_no", "id", "deleted", "modified_at").dropna(subset="id"),
        "change_no",
    )
    edits = edits.select(
        "change_no",
        "id",
        "modified_at",
        col("deleted").eqNullSafe(True).alias("cancelled"),
        explode(lit(list(range(SLOTS_PER_SPAN + LANES)))).alias("slots_back"),
    )
    # Compute the salted keys in the join condition so they add no columns to the shuffled rows.
    cart_salted_key = time_bucket("created_at", window_micros // SLOTS_PER_SPAN) - pmod(
        F.hash("record_no"), LANES
    )
    edit_salted_key = time_bucket("modified_at", window_micros // SLOTS_PER_SPAN) - col(
        "slots_back"
    )
    delay_micros = unix_micros("modified_at") - unix_micros("created_at")
    matches = (
        purchases.join(
            edits, [col("cart_id") == col("id"), cart_salted_key == edit_salted_key]
        )
        .filter(delay_micros.between(0, window_micros))
        .select(
            "record_no",
            "change_no",
            "cart_id",
            col("userid").alias("user_id"),
            floor(delay_micros / MICROS_PER_SECOND).alias("seconds_after"),
            "cancelled",
        )
    )
    return _build_append_stream(matches, warehouse, "quick_edits")


def shopping_sessions(
    carts: DataFrame, warehouse: Warehouse, gap_minutes: int = 30
) -> Stream:
    """Incrementally sessionize each user's carts, starting a new session after a gap longer than ``gap_minutes``.

    Carts in the same time bucket of that length always share a session, so they are pre-aggregated per
    bucket and merged only with stored sessions in the same or an adjacent bucket. Sessions are keyed by
    user and first bucket; a session merged into an earlier one leaves a tombstone row under its old key.
    """
    keys = ["user_id", "first_slot"]
    table = UpsertTable(
        warehouse, "streamed/sessions", f"{SESSION_SCHEMA}, first_slot bigint", keys
    )
    gap_micros = gap_minutes * MICROS_PER_MINUTE
    start_bucket = time_bucket("session_start", gap_micros)
    end_bucket = time_bucket("session_end", gap_micros)

    def read_sessions(users: DataFrame | None = None) -> DataFrame:
        return (
            table.read(matching=users)
            .filter(col("cart_count").isNotNull())
            .drop("first_slot")
        )

    def upsert_sessions(batch_df: DataFrame, batch_no: int) -> None:
        with cached(_aggregate_sessions(batch_df, start_bucket)) as new_sessions:
            candidates = read_sessions(new_sessions).withColumn(
                "slot", explode(sequence(start_bucket - 1, end_bucket + 1))
            )
            matches = candidates.join(
                new_sessions.withColumn("slot", start_bucket),
                ["user_id", "slot"],
                "semi",
            )
            affected = matches.drop("slot").distinct()
            merged = _merge_sessions_within_gap(
                affected.unionByName(new_sessions), gap_micros
            ).withColumn("first_slot", start_bucket)
            table.upsert(
                batch_no,
                merged.join(
                    affected.select("user_id", start_bucket.alias("first_slot")),
                    keys,
                    "full",
                ),
            )

    single_cart_sessions = valid_carts(
        carts.filter(col("created_at").isNotNull())
    ).select(
        "user_id",
        col("created_at").alias("session_start"),
        col("created_at").alias("session_end"),
        lit(1).alias("cart_count"),
        cart_value().alias("total_amount"),
    )
    return Stream(
        warehouse,
        "shopping_sessions",
        single_cart_sessions.writeStream.foreachBatch(upsert_sessions),
        read_sessions,
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate sessions into one per user and ``group_key``."""
    return (
        sessions.groupBy("user_id", group_key.alias("_group"))
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("cart_count").alias("cart_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("_group")
    )


def _merge_sessions_within_gap(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap_micros`` microseconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "after_pause",
        unix_micros("session_start") - unix_micros(max_prev_end) > gap_micros,
    )
    return _aggregate_sessions(
        flagged.withColumn("session_no", count_if("after_pause").over(user_window)),
        col("session_no"),
    )


def _build_append_stream(df: DataFrame, warehouse: Warehouse, name: str) -> Stream:
    writer = df.writeStream.format("parquet").option(
        "path", warehouse.path(f"streamed/{name}")
    )
    return Stream(
        warehouse,
        name,
        writer,
        lambda: warehouse.dataset(f"streamed/{name}", df.schema),
    )
