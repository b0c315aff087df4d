"""Shared first stage of every job: landed records, decoded, validated, de-duplicated.

Copies of one record (same ``partition_no`` and ``msg_offset``) are removed
*after* decoding and projecting, so the de-duplication shuffle carries only
the few typed columns a job needs, never the raw message bytes. It is an
aggregate on the record key, so Spark combines map-side first.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream import config
from civicstream.operators import validation as val
from civicstream.sources import landed

BASE_COLUMNS = ("partition_no", "msg_offset", "broker_ts", "source_topic")


def decoded_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Decode and validate landed records (copies kept); adds typed columns lazily via ``typed``."""
    return val.validate_records(val.decode_records(raw, feed), feed)


def project(decoded: DataFrame, feed: str, columns: Iterable[str | tuple[str, Column]] = ()) -> DataFrame:
    """Select the record key, arrival columns, verdict and the named typed columns of a decoded feed."""
    typed = val.typed_columns(feed)
    exprs: list[Column] = [F.col(c) for c in BASE_COLUMNS] + [F.col("is_valid"), F.col("error_reason")]
    for c in columns:
        if isinstance(c, tuple):
            exprs.append(c[1].alias(c[0]))
        elif c in typed:
            exprs.append(typed[c].alias(c))
        else:
            exprs.append(F.col(c))
    return decoded.select(*exprs)


def records(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    columns: Iterable[str | tuple[str, Column]] = (),
    valid_only: bool = False,
    where: Column | None = None,
    table: str | None = None,
) -> DataFrame:
    """Distinct records of a landed feed with their verdict and the requested typed columns.

    ``columns`` names typed readings (see ``validation.typed_columns``) or
    ``(name, Column)`` pairs over the decoded record; ``where`` keeps only
    records matching a condition on the decoded record.
    """
    decoded = decoded_feed(landed.read_feed(spark, data_dir, feed, table), feed)
    if valid_only:
        # The verdict is a function of the record, so filtering before
        # removing copies is exact and keeps rejects out of the shuffle.
        decoded = decoded.filter(F.col("is_valid"))
    elif where is not None:
        decoded = decoded.filter(where)
    return project(decoded, feed, columns).transform(landed.distinct_records)


def accepted(spark: SparkSession, data_dir: str, feed: str, columns: Iterable[str | tuple[str, Column]] = ()) -> DataFrame:
    """Accepted records of a feed, each once; re-sent records (new offset) stay separate."""
    return records(spark, data_dir, feed, columns, valid_only=True)


def accepted_with_gateway(spark: SparkSession, data_dir: str, feed: str, columns: Iterable[str | tuple[str, Column]] = ()) -> DataFrame:
    """Accepted records of a feed's own table and of its gateway's, which number their records separately."""
    own = accepted(spark, data_dir, feed, columns)
    return own.unionByName(records(spark, data_dir, feed, columns, valid_only=True, table=config.GATEWAY_TABLE[feed]))


def all_feeds(spark: SparkSession, data_dir: str, columns_by_feed=None, where: Column | None = None) -> DataFrame:
    """Distinct records of the four feeds with their verdict, unioned by name."""
    frames = []
    for feed in config.FEEDS:
        cols = (columns_by_feed or {}).get(feed, ())
        frames.append(records(spark, data_dir, feed, cols, where=where))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
