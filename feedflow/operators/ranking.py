"""Top-N rows per group and exact quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedflow.functions.columns import ColumnOrName, zero_if_null

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled
    in full to one partition. This only works up to a threshold, so a larger `n` raises ValueError.
    """
    if n > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        raise ValueError(f"raise {_WINDOW_GROUP_LIMIT_CONF} to keep {n} rows per group")
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def duration_quantiles(
    durations: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank quantiles of integer `seconds`, weighted by `weight`.

    Durations are first aggregated into a histogram, so a group's size depends on its distinct
    durations, not its row count. The result has a column per entry of `percentiles`, plus
    `measured` and `unmeasured` for the total weight of the rows with and without a duration.
    """
    seconds = F.col("seconds")
    histogram = durations.groupBy(*keys, seconds).agg(F.sum("weight").alias("weight"))
    measured_weight = F.sum(F.when(seconds.isNotNull(), F.col("weight")))
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "up_to": measured_weight.over(window.orderBy(seconds)),
            "of": measured_weight.over(window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        zero_if_null(measured_weight).alias("measured"),
        zero_if_null(F.sum(F.when(seconds.isNull(), F.col("weight")))).alias(
            "unmeasured"
        ),
        *(
            F.min(
                F.when(F.col("up_to") * 100 >= F.col("of") * percentile, seconds)
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
