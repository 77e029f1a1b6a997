"""Per-key ordered operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(viewer)`` sends every row of a viewer to one task; the log's
shared account alone holds a tenth of all plays.  The operators here bound the rows any
window partition sees:

* ``previous_value`` splits each key's rows into chunks of the ordering sequence, runs
  ``lag`` inside a chunk, and takes the value that precedes a chunk's first row from a
  small per-chunk summary (one row per key and chunk).
* ``first_row_per_key`` is an aggregate (``min_by`` over a struct), combined map-side.
* ``top_k_per_key`` ranks rows that were already reduced to one per (key, item).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def previous_value(df: DataFrame, key: str, order: str, value: str, alias: str,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``alias``: ``value`` of the row with the next smaller ``order`` in the same key.

    ``order`` must be an integral sequence, unique within a key (e.g. ``event_seq``).
    Null for the key's first row.  No window partition holds more than ``chunk`` rows.
    """
    bucket = F.floor(F.col(order) / F.lit(chunk)).cast("long")
    chunked = df.withColumn("_chunk", bucket)
    w = Window.partitionBy(key, "_chunk").orderBy(order)
    inner = (chunked.withColumn("_prev", F.lag(value).over(w))
                    .withColumn("_pos", F.row_number().over(w)))
    last = chunked.groupBy(key, "_chunk").agg(F.max_by(value, order).alias("_last"))
    carry = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_chunk")))
                 .select(key, "_chunk", "_carry"))
    out = inner.join(carry, [key, "_chunk"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    return out.withColumn(alias, prev).drop("_chunk", "_prev", "_pos", "_carry")


def first_row_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """``key`` plus ``columns`` copied whole from the row with the smallest ``order``.

    Values are never mixed across rows: the row travels as one struct.
    """
    row = F.struct(*[F.col(c) for c in columns])
    first = df.groupBy(key).agg(F.min_by(row, F.col(order)).alias("_row"))
    return first.select(key, *[F.col("_row")[c].alias(c) for c in columns])


def top_k_per_key(counts: DataFrame, key: str, item: str, k: int,
                  order: list[Column], carry: list[str] | None = None) -> DataFrame:
    """``key, rank, item`` (plus ``carry`` columns) for ranks 1..k, ``counts`` holding one
    row per (key, item).

    Spark plans ``row_number() <= k`` with a per-partition group limit ahead of the
    shuffle, so at most ``k`` rows per key and map task are exchanged.
    """
    w = Window.partitionBy(key).orderBy(*order)
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(key, "rank", item, *(carry or []))


def spread_ranks(ranked: DataFrame, key: str, item: str, k: int, prefix: str,
                 fill=None) -> DataFrame:
    """One row per key with ``prefix1..prefixk`` from a ``key, rank, item`` frame."""
    cols = []
    for r in range(1, k + 1):
        c = F.max(F.when(F.col("rank") == r, F.col(item)))
        if fill is not None:
            c = F.coalesce(c, F.lit(fill))
        cols.append(c.alias(f"{prefix}{r}"))
    return ranked.groupBy(key).agg(*cols)
