"""Date spans and gap filling for daily series. Window size over such a series is bounded by the number of days."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, sequence, when

from tillhouse.operators.joins import lookup

DateSpan = tuple[datetime.date | None, datetime.date | None]


def get_date_span(df: DataFrame, date_col: Column | str) -> DateSpan:
    """Return the earliest and latest dates, or ``(None, None)`` if ``df`` is empty."""
    return tuple(df.agg(F.min(date_col), F.max(date_col)).first())


def get_trailing_date_span(
    df: DataFrame, date_col: Column | str, num_days: int
) -> tuple[datetime.date, datetime.date]:
    """Return the span of ``num_days`` days ending on the latest date in ``df``, or today if there is none."""
    end_date = get_date_span(df, date_col)[1] or datetime.date.today()
    return end_date - datetime.timedelta(days=num_days - 1), end_date


def explode_date_span(span: DateSpan) -> Column:
    """Return a column that generates one row per date in ``span``, including both endpoints."""
    start_date, end_date = (lit(bound).cast("date") for bound in span)
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def fill_dates(
    df: DataFrame,
    groups: DataFrame,
    date_col: str,
    span: DateSpan,
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and date in ``span``, filling nulls in the ``zeros`` columns with 0."""
    date_spine = groups.withColumn(date_col, explode_date_span(span))
    filled = lookup(date_spine, df, date_spine.columns, "left")
    return filled.withColumns({name: coalesce(name, lit(0)) for name in zeros})
