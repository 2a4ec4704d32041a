"""Mix sources to target weights by capped water-filling.

Each source gets a share of the mix in proportion to its weight, but at most
`max_epochs` repetitions of its own words; what a full source cannot take is
shared by the others by weight, until no source is above its cap. A source is
then read whole as often as its target allows, and the rest of the target is
filled with documents in a seeded random order. The document on which the
target falls is taken in part, so a source meets its target to the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.session import new_work_dir
from fleetlife.sources.stores import write_and_read

WORD = r"[^\x20\x09-\x0D]+"
# Places in the random order have 63 bits; the upper 12 name the range of the
# order that is summed before single documents are sorted.
PLACE_BITS, RANGE_BITS = 63, 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weigh the rows of `sources` by a repeating list, in code point order of `source`, null last.

    The window has one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1).cast("double"))


def water_level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """The words per unit of weight at which the capped targets add up to `total`.

    Each step is one aggregation that returns three numbers; a step that fills
    no further source is the last.
    """
    level, full = 0.0, -1
    cap = F.col("source_size") * F.lit(max_epochs)
    while True:
        is_full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(
            F.count(F.when(is_full, 1)).alias("n"),
            F.coalesce(F.sum(F.when(is_full, cap)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row.n == full or not row.open:
            return level
        full, level = row.n, (total - row.taken) / row.open


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Return the documents with `mix`, a struct of size, source_size, target,
    taken (words) and epochs (taken / size).

    The targets add up to `share` times all words, or to the sum of the caps if
    that is less. Null and empty texts have size 0 and nothing is taken of them.
    Documents without a source form one source. Rows that share a doc_id hold
    one place in the random order and share what is taken there by size.
    An existing column `mix` is replaced.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "mix"]
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)
    sized = write_and_read(docs.select("source", place.alias("place"), word_count(F.col("text")).alias("size")), new_work_dir(spark, "mix-sizes"))
    ranged = sized.withColumn("range", F.shiftright("place", PLACE_BITS - RANGE_BITS))
    ranges = write_and_read(ranged.groupBy("source", "range").agg(F.sum("size").alias("size")), new_work_dir(spark, "mix-ranges"))
    sources = write_and_read(
        cyclic_weights(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights), new_work_dir(spark, "mix-sources")
    )
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("n")).first().n * min(share, max_epochs)
    level = water_level(sources, total, max_epochs)
    words = F.round("target").cast("bigint")
    targets = (
        sources.withColumn("target", F.least(F.col("weight") * F.lit(level), F.col("source_size") * F.lit(max_epochs)))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0))
        .withColumn("rest", words - F.col("whole") * F.col("source_size"))
    )
    plan = write_and_read(
        targets.alias("t").join(last_places(ranged, ranges, targets).alias("c"), F.expr("t.source <=> c.source"), "left").select(
            "t.source", "source_size", "target", "whole", "cut", "part", "cut_size"
        ),
        new_work_dir(spark, "mix-plan"),
    )

    # `plan` has one row per source; Spark broadcasts it if its file is small enough.
    sized_docs = docs.select(F.struct(*columns).alias("doc"), F.col("source").alias("of"), place.alias("place"), word_count(F.col("text")).alias("size"))
    extra = F.when(F.col("place") == F.col("cut"), F.floor(F.col("size") * F.col("part") / F.col("cut_size"))).when(F.col("place") < F.col("cut"), F.col("size"))
    taken = (F.col("whole") * F.col("size") + F.coalesce(extra, F.lit(0))).cast("bigint")
    mixed = sized_docs.join(plan, F.col("of").eqNullSafe(F.col("source"))).withColumn("taken", taken)
    epochs = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0.0)
    return mixed.select("doc.*", F.struct("size", "source_size", "target", "taken", epochs.alias("epochs")).alias("mix"))


def last_places(ranged: DataFrame, ranges: DataFrame, targets: DataFrame) -> DataFrame:
    """Where in the random order of each source the rest of its target ends.

    Sums over ranges of the order find the one range that holds the end, so
    only that range's rows are sorted. Returns source, cut (the place), part
    (the words to take there) and cut_size (the words that are there).
    """
    until = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
    ends = ranges.withColumn("until", until).alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source and rest < until and rest >= until - size"))
    ends = ends.select("t.source", "range", (F.col("rest") - F.col("until") + F.col("size")).alias("left"))
    inside = ranged.alias("d").join(ends.alias("e"), F.expr("d.source <=> e.source and d.range = e.range"))
    places = inside.groupBy("e.source", "place", "left").agg(F.sum("size").alias("size"))
    until = F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    found = places.withColumn("until", until).where("left < until and left >= until - size")
    return found.select("source", F.col("place").alias("cut"), (F.col("left") - F.col("until") + F.col("size")).alias("part"), F.col("size").alias("cut_size"))
