"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its count. For every coordinate of
the fingerprint each word draws from two gamma distributions and a uniform one,
seeded by the word alone; the smallest resulting value is the sample. Two texts
have the same sample with a probability equal to their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.textops import lower_ascii

SAMPLES = 32
UNIFORM_BITS = 20


def uniform(bits: Column, part: int) -> Column:
    """A number between 0 and 1, from one of three parts of 64 random bits."""
    taken = F.shiftrightunsigned(bits, part * UNIFORM_BITS).bitwiseAND(F.lit((1 << UNIFORM_BITS) - 1))
    return (taken + 0.5) / float(1 << UNIFORM_BITS)


def sample_value(term: Column, log_weight: Column, sample: int) -> Column:
    """What a weighted term draws for one sample: a logarithm, as an integer so that equal draws compare equal."""
    first, second = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    gamma_r = -F.ln(uniform(first, 0) * uniform(first, 1))
    gamma_c = -F.ln(uniform(second, 0) * uniform(second, 1))
    beta = uniform(first, 2)
    step = F.floor(log_weight / gamma_r + beta)
    return ((F.ln(gamma_c) - gamma_r * (step - beta + 1)) * float(1 << 32)).cast("bigint")


def fingerprint_texts(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """Return the keys and `samples`, the array of samples of each text; texts without words have no row.

    `texts` has the key columns and `text`. If it is partitioned by one of the
    keys already, the words are counted and sampled where they lie.
    """
    words = F.filter(F.split(lower_ascii(F.col("text")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    terms = texts.select(*keys, F.explode(words).alias("word")).select(*keys, F.xxhash64("word").alias("term"))
    weighted = terms.groupBy(*keys, "term").agg(F.ln(F.count(F.lit(1)).cast("double")).alias("weight"))
    drawn = [F.min(sample_value(F.col("term"), F.col("weight"), i)).alias(f"s{i}") for i in range(samples)]
    return weighted.groupBy(*keys).agg(*drawn).select(*keys, F.array(*[f"s{i}" for i in range(samples)]).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples; 1 for two texts without words, 0 if only one has none."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0)), F.lit(0), lambda n, x: n + x) / F.size(a)
    return F.when(a.isNull() & b.isNull(), 1.0).otherwise(F.coalesce(equal, F.lit(0.0)))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal text with eight digits per sample; empty without words."""
    return F.coalesce(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(F.hash(s).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), ""), F.lit(""))
