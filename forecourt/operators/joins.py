"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import to_epoch_day

BLOOM_FILTER_WORDS = 2**20


def join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per key. Null keys match each other.

    Adaptive query execution broadcasts the lookup table if its runtime size allows, and otherwise
    splits skewed partitions across tasks. Splitting requires both sides to be shuffled for the
    join, but a lookup table just aggregated by the same keys would reuse its partitioning. Joining
    on a struct of the keys forces the shuffle.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup_df.withColumn("_key", join_key).drop(*keys)
    return df.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def split_by_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that cannot.

    Each key in ``keys_df`` sets one bit among ``num_words`` 64-bit words, so the broadcast size is
    bounded regardless of the key count. False positives are possible, so the first result still
    needs an exact match. Key types must be the same on both sides. Null keys match each other.
    """
    word_index = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(num_words))
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(64)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    might_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(might_match).select(*df.columns), probed.filter(
        ~might_match
    ).select(*df.columns)


def join_within_partition(
    df: DataFrame, lookup_df: DataFrame, partition_col: str, *keys: str
) -> DataFrame:
    """Run an inner :func:`join_null_safe` on a non-null partition column and any further keys.

    The column is also compared on its own, so that a filter on it prunes partitions on both sides.
    """
    joined = join_null_safe(
        df,
        lookup_df.withColumn("_of", F.col(partition_col)),
        [partition_col, *keys],
        "inner",
    )
    return joined.filter(F.col(partition_col) == F.col("_of")).drop("_of")


def asof_join_next_event(
    df: DataFrame, time_col: str, events: DataFrame, event_time_col: str
) -> DataFrame:
    """Join each row to the first event at or after its timestamp, or to nulls if there is none.

    ``events`` is a log, such as of job runs, with one row per timestamp. Each event covers the
    interval since the previous one. Intervals are bucketed by day, so a row is compared only with
    the intervals that overlap its own day.
    """
    interval_start = F.lag(event_time_col).over(Window.orderBy(event_time_col))
    days = F.sequence(
        to_epoch_day(F.coalesce("_after", event_time_col)),
        to_epoch_day(F.col(event_time_col)),
    )
    intervals = events.withColumn("_after", interval_start).withColumn(
        "_span_day", F.explode(days)
    )

    first_day = events.agg(F.min(to_epoch_day(F.col(event_time_col)))).scalar()
    with_day = df.withColumn(
        "_day", F.greatest(to_epoch_day(F.col(time_col)), first_day)
    )
    in_interval = (
        (F.col("_day") == F.col("_span_day"))
        & (F.col("_after").isNull() | (F.col(time_col) > F.col("_after")))
        & (F.col(time_col) <= F.col(event_time_col))
    )
    return with_day.join(intervals, in_interval, "left").drop(
        "_day", "_span_day", "_after"
    )
