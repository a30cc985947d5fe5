"""Whether the lots to be scored still look like those a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel import config
from gavel.functions import non_finite_to_null, parse_decimal_text
from gavel.ml.encoding import numeric_names


def _profile(features: DataFrame, prefix: str) -> DataFrame:
    """Mean and null share of every numeric feature, all from one pass over the table."""
    base = []
    for c in config.BASE_NUMERICS:
        number = parse_decimal_text(c) if isinstance(features.schema[c].dataType, T.StringType) else F.col(c)
        base.append(F.struct(F.lit(c).alias("key"), non_finite_to_null(number).alias("value")))
    counters = F.transform(F.map_entries("counters"), lambda e: F.struct(e["key"].alias("key"), e["value"].cast("double").alias("value")))
    pairs = features.select(F.inline(F.concat(F.array(*base), counters)).alias("feature", "value"))
    null_share = F.avg(F.col("value").isNull().cast("double"))
    return pairs.groupBy("feature").agg(F.avg("value").alias(f"{prefix}_mean"), null_share.alias(f"{prefix}_null_share"))


def feature_drift(training: DataFrame, scored: DataFrame, cutoff_day: int) -> DataFrame:
    """Mean and null share of each numeric feature in the training table and in the scored one.

    Text that is no number, NaN and infinite values count as null.  A table without
    rows gives nulls.
    """
    names = training.sparkSession.createDataFrame([(n,) for n in numeric_names(cutoff_day)], "feature string")
    both = names.join(_profile(training, "train"), "feature", "left").join(_profile(scored, "auction"), "feature", "left")
    return both.select("feature", "train_mean", "auction_mean", "train_null_share", "auction_null_share")
