"""Hot key detection and salted joins that avoid straggler tasks on skewed data."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedflow.session import get_shuffle_partitions

# The fraction of rows sampled to plan a shuffle. It affects partition balance, never results.
SAMPLE_RATE_SETTING = "spark.feedflow.skew.sampleRate"
_DEFAULT_SAMPLE_RATE = "0.001"

_MAX_HOT_KEYS = 1_000
_MIN_HOT_KEY_SAMPLES = 4


def sample_by_hash(df: DataFrame, varying: str) -> DataFrame:
    """Return a small deterministic sample for estimating hot keys and range boundaries.

    Rows are selected by the hash of `varying`, a column that varies within a key. Unlike a random
    sample, this filter is pushed down to the scan, so excluded rows are never parsed.
    """
    rate = _get_sample_rate(df)
    return df.filter(F.shiftrightunsigned(F.xxhash64(varying), 32) < int(rate * 2**32))


def key_hash_in(keys: Sequence[str], key_hashes: Collection[int]) -> Column:
    """Return a predicate that is true when the `xxhash64` of `keys` is in `key_hashes`."""
    hash_literals = ", ".join(f"{key_hash}L" for key_hash in sorted(key_hashes))
    columns = ", ".join(f"`{key}`" for key in keys)
    return F.expr(f"xxhash64({columns}) IN ({hash_literals})")


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str], varying: str) -> list[int]:
    """Return the hashes of the most frequent keys. Any omitted key has at most 0.1% of the rows."""
    key_counts = (
        sample_by_hash(df, varying).groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    )
    hot_keys = key_counts.filter(F.col("count") >= _MIN_HOT_KEY_SAMPLES).orderBy(
        F.desc("count")
    )
    return [row.key_hash for row in hot_keys.take(_MAX_HOT_KEYS)]


def hot_key_hashes_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> list[int]:
    """Like `find_hot_key_hashes`, but use the precomputed row count per key in `count_col`."""
    hot_keys = key_counts.filter(
        F.col(count_col) * _get_sample_rate(key_counts) >= _MIN_HOT_KEY_SAMPLES
    )
    hashes = hot_keys.select(F.xxhash64(*keys).alias("key_hash"), count_col).orderBy(
        F.desc(count_col)
    )
    return [row.key_hash for row in hashes.take(_MAX_HOT_KEYS)]


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has at most one row per key and may be of any size.

    The rows of a hot key are salted across all tasks, and its lookup row is replicated for each
    salt value. Other keys join as usual.

    Args:
        keys: Join key columns, with the same names and types on both sides.
        spread_by: The column of `df` to derive the salt from. It must vary within a key.
        how: `left`, `inner`, `left_semi` or `left_anti`.
        sample_from: A DataFrame with the same keys that is cheaper to sample than `df`.
    """
    hot_key_hashes = find_hot_key_hashes(
        df if sample_from is None else sample_from, keys, spread_by
    )
    return salted_join(df, lookup_df, keys, spread_by, hot_key_hashes, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    hot_key_hashes: Collection[int],
    how: str,
) -> DataFrame:
    """Join as in `skew_aware_join`, using precomputed hot key hashes."""
    if not hot_key_hashes:
        return df.join(lookup_df, list(keys), how)
    num_salts = F.when(
        key_hash_in(keys, hot_key_hashes), 4 * get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.hash(spread_by), num_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _get_sample_rate(df: DataFrame) -> float:
    return float(df.sparkSession.conf.get(SAMPLE_RATE_SETTING, _DEFAULT_SAMPLE_RATE))
