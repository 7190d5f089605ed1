"""Feature standardization, globally or per group."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, stddev_pop, struct, when

from tickwright.operators.joins import lookup_join

# A standard deviation this small relative to the mean is floating-point noise in a constant column.
ZERO_VARIANCE_TOLERANCE = 1e-12


def with_standardized_features(
    df: DataFrame, feature_columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``features`` vector of z-scores for the given columns. Constant columns become 0."""
    moments = array(
        *(
            struct(avg(name).alias("mean"), stddev_pop(name).alias("sd"))
            for name in feature_columns
        )
    )
    stats = df.groupBy(*group_keys).agg(moments.alias("moments"))
    if group_keys:
        with_moments = lookup_join(df, stats, group_keys)
    else:
        with_moments = df.withColumn("moments", stats.scalar())

    z_scores = []
    for i, name in enumerate(feature_columns):
        mean = col("moments")[i]["mean"]
        stddev = col("moments")[i]["sd"]
        has_variance = stddev > ZERO_VARIANCE_TOLERANCE * F.abs(mean)
        z_scores.append(when(has_variance, (col(name) - mean) / stddev).otherwise(0.0))
    return with_moments.withColumn("features", array_to_vector(array(*z_scores))).drop(
        "moments"
    )
