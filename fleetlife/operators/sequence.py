"""Row positions and overlapping chunks of per-unit sequences.

Rolling features and model windows look at the previous rows of the same unit.
A plain `Window.partitionBy(unit)` puts a whole unit into one task, and one
test-bench engine may hold a large share of all rows. These helpers keep every
window partition bounded instead:

1. `with_positions` numbers the rows of each unit (1-based, by cycle) using
   partitions of one unit and one cycle range, plus a small table of per-range
   row counts whose running sum gives each range its offset.
2. `with_lookback` cuts the numbered rows into chunks of `chunk_rows`
   positions and copies the last `lookback` rows of each chunk into the next
   one as context, so a frame of `lookback + 1` rows never crosses a chunk.

`in_cycle_chunks` does both at once for rows that are already partitioned by unit
and range of cycles, without another shuffle of them.

A window over (unit, chunk) then gives the same values as a window over the
whole unit, with no partition larger than `chunk_rows + lookback` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import config

POS = "pos"
N_ROWS = "n_rows"
CHUNK = "_chunk"
CONTEXT = "_context"

# Cycle range of one positioning partition and positions per chunk; both bound
# the rows a single window task sorts.
BUCKET_CYCLES = 4096
CHUNK_ROWS = 4096


def with_positions(
    df: DataFrame,
    unit_keys=config.UNIT_KEYS,
    order=config.ORDER_COL,
    bucket_cycles: int = BUCKET_CYCLES,
    buckets=None,
    last_as: str | None = None,
    ranges=None,
) -> DataFrame:
    """Add `pos`, the 1-based row number of each row in its group by `order`,
    and `n_rows`, the group's row count.

    `order` is a column name or a list of names whose values are unique within
    a group. `buckets` are expressions that never decrease along `order`
    (default: the first order column divided into ranges of `bucket_cycles`);
    rows are ranked inside (group, bucket) and each bucket gets the running sum
    of the earlier buckets' counts as offset. `last_as` names an optional
    column with the group's largest first order value (a unit's last cycle).
    A group with very many buckets needs `ranges`, an expression of the bucketed
    columns that never decreases either: offsets are then summed inside each
    range, and only one row per range is summed over the whole group.
    """
    keys = list(unit_keys)
    order_cols = [order] if isinstance(order, str) else list(order)
    if buckets is None:
        buckets = [F.floor(F.col(order_cols[0]) / F.lit(bucket_cycles))]
    bcols = [f"_b{i}" for i in range(len(buckets))]
    b = df.withColumns(dict(zip(bcols, buckets)))
    # Rank, count and extreme of each (group, bucket) come from one window. The
    # ranked rows and the small per-bucket table both read it, so callers whose
    # input is costly write it first.
    part = Window.partitionBy(*keys, *bcols)
    extra_cols = {"_count": F.count(F.lit(1)).over(part)}
    if last_as:
        extra_cols["_last"] = F.max(order_cols[0]).over(part)
    in_bucket = b.withColumn("_rank", F.row_number().over(part.orderBy(*order_cols))).withColumns(extra_cols)
    firsts = in_bucket.where(F.col("_rank") == 1)
    totals = {N_ROWS: F.sum("_count")} | ({last_as: F.max("_last")} if last_as else {})
    if ranges is None:
        offsets = summed_before(firsts.select(*keys, *bcols, *extra_cols), keys, bcols, totals)
    else:
        counts = firsts.select(*keys, *bcols, *extra_cols, ranges.alias("_range"))
        wide = counts.groupBy(*keys, "_range").agg(F.sum("_count").alias("_count"), *([F.max("_last").alias("_last")] if last_as else []))
        wide = summed_before(wide, keys, ["_range"], totals).withColumnRenamed("_offset", "_before")
        inner = summed_before(counts, [*keys, "_range"], bcols, {}).join(wide, [*keys, "_range"])
        offsets = inner.withColumn("_offset", F.col("_offset") + F.col("_before")).drop("_range", "_before")
    in_bucket = in_bucket.drop(*extra_cols.keys())
    # A sort-merge join on (group, bucket): the ranked rows are already
    # partitioned and sorted that way by their window, so only the small
    # offsets table moves. Left to itself, adaptive execution may broadcast
    # the ranked rows instead and run everything after on the offsets' few
    # partitions; the offsets grow with the number of units, so they are not
    # broadcast either.
    out = in_bucket.hint("merge").join(offsets, keys + bcols)
    return out.withColumn(POS, (F.col("_offset") + F.col("_rank")).cast("bigint")).drop(*bcols, "_rank", "_offset")


def summed_before(counts: DataFrame, keys: list[str], order: list[str], totals: dict) -> DataFrame:
    """For each row the sum (`_offset`) of `_count` over the earlier rows of its group, and totals of the group."""
    group = Window.partitionBy(*keys)
    earlier = F.sum("_count").over(group.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return counts.select(*keys, *order, F.coalesce(earlier, F.lit(0)).alias("_offset"), *[total.over(group).alias(name) for name, total in totals.items()])


def with_lookback(df: DataFrame, lookback: int, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Assign each positioned row to chunk `(pos - 1) // chunk_rows` and copy
    the last `lookback` rows of every chunk into the next chunk with
    `_context = true`. Frames of up to `lookback` preceding rows are then exact
    inside (unit, chunk); drop the context rows after windowing."""
    if lookback >= chunk_rows:
        raise ValueError("lookback must be smaller than chunk_rows")
    home = F.floor((F.col(POS) - 1) / F.lit(chunk_rows))
    offset = F.pmod(F.col(POS) - 1, F.lit(chunk_rows))
    if lookback <= 0:
        return df.withColumn(CHUNK, home).withColumn(CONTEXT, F.lit(False))
    copies = F.when(
        offset >= F.lit(chunk_rows - lookback),
        F.array(F.struct(home.alias("c"), F.lit(False).alias("x")), F.struct((home + 1).alias("c"), F.lit(True).alias("x"))),
    ).otherwise(F.array(F.struct(home.alias("c"), F.lit(False).alias("x"))))
    out = df.withColumn("_copy", F.explode(copies))
    return out.withColumn(CHUNK, F.col("_copy.c")).withColumn(CONTEXT, F.col("_copy.x")).drop("_copy")


def with_cycle_chunks(df: DataFrame, bucket_cycles: int = BUCKET_CYCLES) -> DataFrame:
    """Assign each row to the chunk of its range of cycles, for `in_cycle_chunks`."""
    return df.withColumn(CHUNK, F.floor(F.col(config.ORDER_COL) / F.lit(bucket_cycles)))


def in_cycle_chunks(df: DataFrame, lookback: int, unit_keys=config.UNIT_KEYS, last_as: str | None = None) -> DataFrame:
    """What `with_positions` and `with_lookback` add, for rows that `with_cycle_chunks` has assigned.

    Rows that come partitioned by unit and chunk, as from `curate`, stay where they
    are: only the last `lookback` rows of each chunk are shuffled, to be put in front
    of the unit's next one.
    """
    keys = [*unit_keys, CHUNK]
    rest = [c for c in df.columns if c not in keys]
    part = Window.partitionBy(*keys)
    # The join below drops rows without a cycle. Said here, it holds for both of its
    # sides, which can then read the same shuffled rows.
    ranked = df.where(F.col(CHUNK).isNotNull()).withColumns({"_rank": F.row_number().over(part.orderBy(config.ORDER_COL)), "_count": F.count(F.lit(1)).over(part)})
    ends = ranked.where(F.col("_rank") > F.col("_count") - lookback).groupBy(*keys).agg(
        F.max("_count").alias("_count"), F.max(config.ORDER_COL).alias("_last"), F.sort_array(F.collect_list(F.struct("_rank", *rest))).alias("_end")
    )
    unit = Window.partitionBy(*unit_keys)
    by_chunk = unit.orderBy(CHUNK)
    # A chunk may have fewer rows than are needed, so the ends of several go in front.
    before = F.flatten(F.collect_list("_end").over(by_chunk.rowsBetween(-lookback, -1)))
    chunks = ends.select(
        *keys, F.coalesce(F.sum("_count").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.slice(before, F.greatest(F.size(before) - lookback + 1, F.lit(1)), lookback).alias("_before"),
        F.sum("_count").over(unit).alias(N_ROWS), *([F.max("_last").over(unit).alias(last_as)] if last_as else []),
    )
    own = F.array(F.struct(F.lit(False).alias(CONTEXT), (F.col("_offset") + F.col("_rank")).alias(POS), *rest))
    first_pos = F.col("_offset") - F.size("_before") + 1
    context = F.transform("_before", lambda row, i: F.struct(F.lit(True).alias(CONTEXT), (first_pos + i).alias(POS), *[row[c].alias(c) for c in rest]))
    # The merge hint keeps the rows in place, as in `with_positions`.
    joined = ranked.drop("_count").hint("merge").join(chunks, keys)
    rows = F.when((F.col("_rank") == 1) & (F.size("_before") > 0), F.concat(context, own)).otherwise(own)
    return joined.select(*keys, N_ROWS, *([last_as] if last_as else []), F.inline(rows))


def chunk_window(unit_keys=config.UNIT_KEYS) -> Window:
    """Window over one chunk of one unit, ordered by position."""
    return Window.partitionBy(*unit_keys, CHUNK).orderBy(POS)
