"""Sample a corpus to target token shares using only built-in Spark functions.

Token counts are aggregated into cells, one per combination of classes such as source, language and
topic. Iterative proportional fitting (raking) then scales the cell weights to match each margin in
turn, until all match. A cell's sampling probability is its weight divided by its token count.

Shares and cells are DataFrames, raked with aggregations and joins, so any number of classes works.
Documents are read twice, and are shuffled only if the cells are too large to broadcast.
"""

import math
import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickwright.llm.tables import scratch, stored
from tickwright.operators.joins import lookup_join

# Column name -> column value -> target share of tokens.
Targets = Mapping[str, Mapping[str, float]]

MAX_BROADCAST_BYTES = 32 << 20
TOLERANCE = 1e-4
MAX_ITERATIONS = 60
ITERATIONS_PER_CHECK = 4
# Keeps the sampling rate finite when a class has too few tokens to reach its target.
MAX_RATE = 1e12


def word_count(text: Column) -> Column:
    """Count whitespace-separated words as a cheap proxy for tokens. Null counts as 0."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def vocabulary_topic(text: Column, num_topics: int = 8) -> Column:
    """Assign a proxy topic label by bucketing the MinHash of the text's longer words.

    The more such words two texts share, the likelier they share a bucket. Null if there are none.
    """
    words = regexp_extract_all(text, lit(r"\p{Ll}{7,}"), 0)
    return pmod(
        array_min(transform(words, lambda word: xxhash64(word))), lit(num_topics)
    )


def token_totals(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum ``n_tokens`` grouped by ``columns`` and materialize the result. Null counts as 0."""
    tokens = F.sum(greatest(col("n_tokens").cast("long"), lit(0))).alias("n_tokens")
    return stored(docs.groupBy(*columns).agg(tokens), "token-totals")


def tempered_shares(
    totals: DataFrame, fraction: float, exponent: float = 0.5
) -> dict[str, DataFrame]:
    """Return a DataFrame per column with each value's ``label`` and temperature-scaled ``share``.

    Shares are proportional to each value's token count raised to ``exponent``, which rebalances a
    skewed corpus. Each share is capped at what the value can supply when ``fraction`` of all tokens
    are sampled. Null keeps its original share.
    """
    columns = totals.drop("n_tokens").columns
    _validate_targets(dict.fromkeys(columns, {}), fraction)
    total_tokens = totals.select(F.sum("n_tokens")).first()[0] or 1
    shares = {}
    size = col("size")
    weight = size**exponent
    cap = size / fraction
    is_scaled = isnotnull("label") & (size > 0)
    for column in columns:
        sizes = totals.groupBy(col(column).cast("string").alias("label"))
        sizes = sizes.agg((F.sum("n_tokens") / total_tokens).alias("size"))
        share = least(
            weight * _water_filling_level(sizes.filter(is_scaled), weight, cap), cap
        )
        share = when(is_scaled, share).otherwise(size)
        shares[column] = sizes.select("label", share.alias("share"))
    return shares


def tempered_targets(
    totals: DataFrame, fraction: float, exponent: float = 0.5
) -> Targets:
    """Collect ``tempered_shares`` to the driver, to inspect or adjust for ``mix_to_targets``."""
    shares = tempered_shares(totals, fraction, exponent)
    return {
        name: dict(df.dropna().filter("share > 0").collect())
        for name, df in shares.items()
    }


def rake(
    totals: DataFrame,
    targets: Targets,
    fraction: float,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit per-cell sampling probabilities that keep ``fraction`` of all tokens.

    Returns the ``classes``, ``tokens`` and ``probability`` of each cell. Values missing from a
    column's targets, including null, form one class that gets the remaining share. Probabilities
    are capped at 1, so a class that is too small is kept in full and falls short of its target.
    Raking stops once a sweep moves less than ``tolerance`` of the token budget, or with a warning
    after ``max_sweeps``. Use ``achieved_shares`` to check the fit.
    """
    _validate_targets(targets, fraction)
    shares = [_shares_to_df(totals.sparkSession, target) for target in targets.values()]
    return _rake_cells(
        totals, _class_indices(targets), shares, fraction, tolerance, max_sweeps
    )


def achieved_shares(cells: DataFrame, targets: Targets) -> Targets:
    """Return each target value's expected share of the sampled tokens, or 0 if it has none."""
    expected = F.sum(col("tokens") * col("probability"))
    margins = (
        cells.select("*", posexplode("classes"))
        .groupBy("pos", "col")
        .agg(expected)
        .collect()
    )
    total_tokens = sum(tokens for margin, _, tokens in margins if margin == 0) or 1
    achieved = {
        (margin, index): tokens / total_tokens for margin, index, tokens in margins
    }
    return {
        name: {
            value: achieved.get((margin, index), 0.0)
            for index, value in enumerate(shares, 1)
        }
        for margin, (name, shares) in enumerate(targets.items())
    }


def sample_mixture(
    docs: DataFrame, cells: DataFrame, targets: Targets, seed: int = 0
) -> DataFrame:
    """Return the sampled documents with all their columns and their raked cell's ``probability``.

    The random draw depends only on ``doc_id`` and the seed, so it is deterministic and identical
    for rows with the same id, including null. An existing ``probability`` column is replaced.
    """
    return _sample_documents(docs, cells, _class_indices(targets), seed)


def mix_to_targets(
    docs: DataFrame, targets: Targets, fraction: float, seed: int = 0
) -> DataFrame:
    """Sample ``fraction`` of the corpus's total ``n_tokens``, matching the target shares.

    See ``rake`` and ``sample_mixture``. Duplicate rows each count; empty input gives empty output.
    """
    cells = rake(token_totals(docs, list(targets)), targets, fraction)
    return sample_mixture(docs, cells, targets, seed)


def mix_by_temperature(
    docs: DataFrame,
    columns: Sequence[str],
    fraction: float,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Like ``mix_to_targets``, with ``tempered_shares`` computed from the documents themselves."""
    totals = token_totals(docs, columns)
    shares = tempered_shares(totals, fraction, exponent)
    classes = array(*(col(name).cast("string") for name in shares))
    return _sample_documents(
        docs, _rake_cells(totals, classes, [*shares.values()], fraction), classes, seed
    )


def _water_filling_level(sizes: DataFrame, weight: Column, cap: Column) -> float:
    """Find the share per unit of weight at which the capped shares sum to the total size.

    The excess of capped classes is redistributed to the others until no new class hits its cap.
    """
    level, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * level
        remaining = F.sum("size") - F.sum(when(is_capped, cap).otherwise(0))
        uncapped_weight = F.sum(when(~is_capped, weight))
        next_level, capped_count = sizes.select(
            try_divide(remaining, uncapped_weight), count_if(is_capped)
        ).first()
        if next_level is None or capped_count <= prev_capped_count:
            return level
        level = max(level, next_level)
        prev_capped_count = capped_count


def _shares_to_df(spark: SparkSession, shares: Mapping[str, float]) -> DataFrame:
    """Convert one column's targets to a DataFrame with labels matching ``_class_indices``."""
    remainder = max(1.0 - sum(shares.values()), 0.0)
    share_array = lit([remainder, *map(float, shares.values())])
    return spark.range(1, numPartitions=1).select(
        posexplode(share_array).alias("label", "share")
    )


def _rake_cells(
    totals: DataFrame,
    classes: Column,
    shares: Sequence[DataFrame],
    fraction: float,
    tolerance: float = TOLERANCE,
    max_sweeps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Implement ``rake``, given one DataFrame per margin with every ``label`` and its ``share``."""
    cells = totals.groupBy(classes.alias("classes")).agg(
        F.sum("n_tokens").alias("tokens")
    )
    probability = least("rate", lit(1.0))
    tokens = col("tokens")
    budget = fraction * (totals.select(F.sum("n_tokens")).first()[0] or 0)
    for margin, shares_df in enumerate(shares):
        target_tokens = (col("share") * budget).alias(f"wanted_{margin}")
        cells = _join_on_class(cells, margin, shares_df.select("label", target_tokens))

    with scratch(totals.sparkSession, "raking") as materialize:
        cells = materialize(cells.withColumn("rate", lit(float(fraction))))
        for _ in range(math.ceil(max_sweeps / ITERATIONS_PER_CHECK)):
            for _ in range(ITERATIONS_PER_CHECK):
                cells = cells.withColumn("before", probability)
                for margin in range(len(shares)):
                    # Each step reads the cells twice; materialize so the plan doesn't double.
                    cells = materialize(_scale_to_margin(cells, margin))
            delta = cells.select(
                F.sum(F.abs(probability - col("before")) * tokens)
            ).first()[0]
            if (delta or 0) <= tolerance * budget:
                break
        else:
            warnings.warn(
                f"raking has not settled in {max_sweeps} sweeps", stacklevel=3
            )
        cells = cells.select("classes", "tokens", probability.alias("probability"))
        return stored(cells, "mixture")


def _scale_to_margin(cells: DataFrame, margin: int) -> DataFrame:
    """Scale the cell rates so that each class in one margin gets its share of the token budget.

    Saturated cells (rate >= 1) have no more tokens to add, so the others must cover any shortfall.
    """
    rate = col("rate")
    tokens = col("tokens")
    target = F.max(f"wanted_{margin}")
    saturated = F.sum(when(rate >= 1, tokens).otherwise(0))
    unsaturated = F.sum(when(rate < 1, rate * tokens).otherwise(0))
    scale = greatest(
        try_divide(target, saturated + unsaturated),
        try_divide(target - saturated, unsaturated),
    )
    scales = cells.groupBy(col("classes")[margin].alias("label"))
    scales = scales.agg(coalesce(scale, lit(1.0)).alias("scale"))
    scaled_rate = least(rate * col("scale"), lit(MAX_RATE))
    return (
        _join_on_class(cells, margin, scales)
        .withColumn("rate", scaled_rate)
        .drop("scale")
    )


def _join_on_class(cells: DataFrame, margin: int, lookup: DataFrame) -> DataFrame:
    """Join the cells to a lookup table on their class label in one margin."""
    labelled = cells.withColumn("label", col("classes")[margin])
    return lookup_join(labelled, lookup, ["label"]).drop("label")


def _sample_documents(
    docs: DataFrame, cells: DataFrame, classes: Column, seed: int
) -> DataFrame:
    draw = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / float(1 << 53)
    docs = docs.drop("probability")
    rows = docs.select(
        struct("*").alias("row"), classes.alias("classes"), draw.alias("lot")
    )
    cell_bytes = octet_length(to_json("classes")) + 16 * F.size("classes") + 48
    if (cells.select(F.sum(cell_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        cells = broadcast(cells)
    joined = lookup_join(rows, cells, ["classes"])
    return joined.filter(col("lot") < col("probability")).select("row.*", "probability")


def _class_indices(targets: Targets) -> Column:
    """Return the 1-based index of a row's value in each column's targets, or 0 if not listed."""
    indices = [
        array_position(lit([*shares]).cast("array<string>"), col(name).cast("string"))
        for name, shares in targets.items()
    ]
    return array(*(coalesce(index, lit(0)).cast("int") for index in indices))


def _validate_targets(targets: Targets, fraction: float) -> None:
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "give at least one column, and a fraction above 0 and at most 1"
        )
    for name, shares in targets.items():
        if min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9:
            raise ValueError(
                f"the shares of {name} must not be negative or add up to more than 1"
            )
