"""API request logs: scans, date and event windows, de-duplication and checks.

The log table is the largest input.  Every operator here is a projection or a
filter that Catalyst pushes into the Parquet scan (merchant, event and
year/month/day predicates), or a single keyed aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringwise.functions.identity import EVENT_LABELS, body_verdict
from ringwise.functions.times import to_date

LOG_COLUMNS = ["merchant_id", "event", "request_body", "request_ts", "year", "month", "day"]


def partition_date():
    """The arrival date of a row, made of its storage partition columns."""
    return F.make_date("year", "month", "day")


def busiest_merchant(logs: DataFrame) -> str | None:
    """The merchant with most log rows (ties: smallest id); one small aggregate."""
    row = (logs.groupBy("merchant_id").count()
               .orderBy(F.col("count").desc(), F.col("merchant_id").asc())
               .select("merchant_id").first())
    return None if row is None else row[0]


def log_scan(logs: DataFrame, merchant_id: str, columns=LOG_COLUMNS) -> DataFrame:
    """One merchant's rows with the columns later steps need; repeats kept.

    The equality on ``merchant_id`` reaches the Parquet reader as a pushed filter
    and ``response`` is never read.
    """
    return logs.where(F.col("merchant_id") == F.lit(merchant_id)).select(*columns)


def resolve_window(end_date, start_date=None, retention_days: int | None = None) -> tuple[dt.date, dt.date]:
    """Inclusive date range: an explicit start wins, else ``end - retention_days``."""
    end = to_date(end_date)
    if start_date is not None:
        start = to_date(start_date)
    elif retention_days is not None:
        start = end - dt.timedelta(days=int(retention_days))
    else:
        raise ValueError("give either start_date or retention_days")
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    return start, end


def log_date_window(logs: DataFrame, end_date, start_date=None, retention_days: int | None = None) -> DataFrame:
    """Rows whose partition date lies in ``[start, end]``; the request time is not tested.

    The range is a true date range (it crosses month and year ends).  Extra
    bounds on ``year`` let the scan prune partitions and row groups even where
    the date expression itself cannot be pushed.
    """
    start, end = resolve_window(end_date, start_date, retention_days)
    exact = partition_date().between(F.lit(start), F.lit(end))
    return logs.where(_month_bounds(start, end) & exact)


def _month_bounds(start: dt.date, end: dt.date):
    """Pushable predicates on year and month covering the range.

    ``make_date`` itself cannot be pushed into a Parquet reader, but equality and
    ``IN`` on the partition columns can; for ranges of up to two years the covered
    months are listed per year, otherwise only the years are bounded.
    """
    years = range(start.year, end.year + 1)
    if len(years) > 2:
        return F.col("year").between(start.year, end.year)
    cond = None
    for y in years:
        lo = start.month if y == start.year else 1
        hi = end.month if y == end.year else 12
        part = (F.col("year") == y) & F.col("month").isin(list(range(lo, hi + 1)))
        cond = part if cond is None else cond | part
    return cond


def log_event_filter(logs: DataFrame, event_types=None) -> DataFrame:
    """Rows of the listed event types (exact match); ``None`` or ``[]`` keeps all."""
    if not event_types:
        return logs
    return logs.where(F.col("event").isin(list(event_types)))


def log_dedupe(logs: DataFrame) -> DataFrame:
    """One row per ``request_id``; a redelivered request repeats the whole row.

    Shuffles on ``request_id`` only, so a busy merchant does not concentrate the
    work on one task.
    """
    return logs.dropDuplicates(["request_id"])


def body_quarantine(logs: DataFrame, rules: dict[str, str] = EVENT_LABELS) -> DataFrame:
    """Rows of registered events whose body yields no identity, with the reason."""
    return (body_verdict(logs.where(F.col("event").isin(list(rules))), rules)
            .where(F.col("reason").isNotNull())
            .select("request_id", "merchant_id", "event", "request_body", "reason"))


def write_quarantine(logs: DataFrame, out_dir: str, rules: dict[str, str] = EVENT_LABELS) -> DataFrame:
    """Write good rows and quarantined rows of registered events to separate folders.

    Returns the count per reason ('ok' for good rows), read back from the written
    data so the body check runs once.
    """
    checked = body_verdict(logs.where(F.col("event").isin(list(rules))), rules)
    (checked.withColumn("status", F.coalesce("reason", F.lit("ok")))
            .drop("label", "value")
            .write.mode("errorifexists").partitionBy("status").parquet(out_dir))
    return read_quarantine(logs, out_dir).groupBy("status").count()


def read_quarantine(logs: DataFrame, out_dir: str) -> DataFrame:
    """The rows written by ``write_quarantine`` with the columns of ``logs``, reason and status; there may be none."""
    schema = T.StructType([*logs.schema.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return logs.sparkSession.read.schema(schema).parquet(out_dir)


def late_log_rows(logs: DataFrame) -> DataFrame:
    """Per merchant and lateness in days, rows that arrived after the request day."""
    lateness = F.datediff(partition_date(), F.to_date("request_ts"))
    return (logs.where(F.col("request_ts").isNotNull())
                .select("merchant_id", "request_id", lateness.alias("lateness_days"))
                .where(F.col("lateness_days") > 0)
                .groupBy("merchant_id", "lateness_days")
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.countDistinct("request_id").alias("distinct_requests")))

