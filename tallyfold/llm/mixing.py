"""Source mixing to target weights by entropy balancing, using only DataFrame operations.

Among the sampling rates that meet each source's target word count, entropy balancing (Hainmueller,
2012) picks those closest in relative entropy to sampling every document once. The rates are
exponential tilts, `min(max_copies, exp(tilt * size))`, with one multiplier per source, found by
Newton's method on the convex dual. Targets are therefore met by changing as few documents as
possible: long documents are upsampled or downsampled more than short ones.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.columns import with_column_no_pushdown
from tallyfold.llm.corpus import pack_row, unpack_row, words
from tallyfold.llm.scratch import Scratch
from tallyfold.operators.joins import broadcast_if_small, join_on_keys
from tallyfold.operators.skew import join_lookup_tables
from tallyfold.session import shuffle_partitions

_TOLERANCE = 1e-7
_MAX_NEWTON_STEPS = 100


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` has one row per `source` with its `weight`; missing sources get weight 0. The word
    budget, `share` times the total word count, is split across sources by weight. Each target is
    capped at `max_copies` times the source's word count, and the excess is redistributed to the
    other sources by weight.

    Adds or replaces these columns in `docs`: `size` (word count), `source_size`, `target`, `rate`,
    `copies` (the rate rounded up or down) and `taken` (`copies * size`). A source's sampled word
    count is within half a document of its target, and depends only on the data and `seed`.

    Null is treated as a regular source, and ids may be null. A null, empty or blank text has size 0
    and no copies. Rows with the same id, source and text all count, and are rounded as one
    document. Texts may be any length, and empty input returns no rows.
    """
    # Map 52 bits of the hash to a uniform draw in the open interval (0, 1).
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), id_col, source_col, text_col), 12
    )
    packed = pack_row(docs, source=F.col(source_col), draw=(hash_bits + 0.5) / 2.0**52)
    word_count = F.size(words(F.col("row")[text_col])).cast("bigint")
    packed = with_column_no_pushdown(packed, "size", word_count)

    with Scratch(docs.sparkSession, "mix") as scratch:
        doc_stats = scratch.store(packed.drop("row"))
        histogram = scratch.store(
            doc_stats.groupBy("source", "size").agg(F.count("*").alias("docs"))
        )
        targets = _compute_source_targets(
            scratch, histogram, weights, share, max_copies
        )
        tilts = _solve_dual(scratch, histogram, targets, max_copies)
        cutoffs = _compute_priority_cutoffs(scratch, doc_stats, tilts, max_copies)
        sampling_params = join_on_keys(tilts, cutoffs, ["source"], "left")
        with_rates = _with_rate_and_priority(
            join_lookup_tables(packed, {"source": sampling_params}, ["draw"]),
            max_copies,
        )

    rounds_up = F.expr(
        "priority < nvl(cutoff, double('inf')) OR priority = cutoff AND inclusive"
    )
    copies = F.floor("rate") + F.when(rounds_up, 1).otherwise(0)
    output_cols = {
        name: F.col(name) for name in ("size", "source_size", "target", "rate")
    }
    return unpack_row(
        with_rates, output_cols | {"copies": copies, "taken": copies * F.col("size")}
    )


def replicate_rows(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of a `plan_mix` result `copies` times, adding a 1-based `copy` index."""
    sampled = mix_plan.filter("copies > 0")
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))


def _compute_source_targets(
    scratch: Scratch,
    histogram: DataFrame,
    weights: DataFrame,
    share: float,
    max_copies: int,
) -> DataFrame:
    """Compute each source's `target` word count by water-filling.

    The words per unit of weight are increased until no more sources reach their cap.
    """
    size = F.col("size")
    sources = histogram.groupBy("source").agg(
        F.sum(size * F.col("docs")).alias("source_size"),
        F.sum(F.pow(size, 2) * F.col("docs")).alias("squares"),
        F.min(F.nullifzero(size)).alias("shortest"),
        F.max(size).alias("longest"),
    )
    with_weights = join_on_keys(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    sources = scratch.store(with_weights.withColumn("weight", weight))

    cap = F.col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        remaining_budget = F.sum(
            F.col("source_size") * share - F.when(is_capped, cap).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    is_capped = F.col("target") >= F.col("source_size") * max_copies
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(is_capped | (exponent >= math.log(max_copies)), float(max_copies))
        .otherwise(F.exp(exponent))
    )


def _solve_dual(
    scratch: Scratch, histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt`, with one aggregation over the histogram per Newton step.

    The dual's gradient is a source's expected word count minus its target, and its Hessian is
    diagonal. A step that leaves the bracketing interval falls back to bisection.
    """
    log_ratio = F.log(F.try_divide("target", "source_size"))
    bounds = [
        F.try_divide(log_ratio, F.col(size_col)) for size_col in ("shortest", "longest")
    ]
    state = targets.select(
        "source",
        "source_size",
        "target",
        F.try_divide(log_ratio * F.col("source_size"), "squares").alias("tilt"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
    )
    rate = _sampling_rate(max_copies)
    tilt = F.col("tilt")
    gradient = F.col("gradient")
    expected_words = rate * F.col("size") * F.col("docs")
    not_converged = F.abs(gradient) > _TOLERANCE * F.greatest("target", F.lit(1.0))
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton_tilt = tilt - F.try_divide(gradient, "hessian")
    next_tilt = F.when(newton_tilt.between(low, high), newton_tilt).otherwise(
        F.signum(tilt) * F.sqrt(low * high)
    )
    updates = {
        "tilt": F.when(not_converged, next_tilt).otherwise(tilt),
        "low": low,
        "high": high,
    }

    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = scratch.store(
            join_on_keys(histogram, state, ["source"])
            .groupBy(*state.columns)
            .agg(
                (_deterministic_sum(expected_words) - F.col("target")).alias(
                    "gradient"
                ),
                _deterministic_sum(
                    F.when(rate < max_copies, expected_words * F.col("size"))
                ).alias("hessian"),
            )
        )
        if not derivatives.filter(not_converged).count():
            return derivatives.select("source", "source_size", "target", "tilt")
        state = derivatives.withColumns(updates).select(*state.columns)
    raise ArithmeticError("the rates of the mix did not converge")


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that, unlike a sum of doubles, the result is independent of row order."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")


def _with_rate_and_priority(docs: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling `rate` and its `priority` for rounding up (null for integer rates).

    Priorities follow Pareto sampling (Rosen, 1997): the probability of a negative priority equals
    the fractional part of the rate.
    """
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    priority = F.log(draw * (1 - fraction)) - F.log(fraction * (1 - draw))
    return docs.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "priority", priority
    )


def _compute_priority_cutoffs(
    scratch: Scratch, doc_stats: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Find the priority cutoff for rounding up that brings each source closest to its target.

    Word counts are first aggregated by priority bin, and only the bin containing the cutoff is
    sorted, so no task has to sort an entire source.
    """
    with_rates = _with_rate_and_priority(
        join_on_keys(doc_stats, broadcast_if_small(tilts), ["source"]), max_copies
    )
    binned = with_rates.withColumn(
        "bin", F.floor(F.col("priority") * shuffle_partitions(scratch.spark))
    )
    bins = binned.groupBy("source", "target", "bin").agg(
        F.sum("size").alias("words"),
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
    )
    shortfall = F.col("target") - F.sum("certain").over(Window.partitionBy("source"))
    bins = bins.withColumn("gap", F.greatest(shortfall, F.lit(0.0))).dropna(
        subset="bin"
    )
    cutoff_bins = scratch.store(
        _find_cutoff_rows(bins, "bin").select("source", "bin", "gap")
    )
    words_by_priority = (
        join_on_keys(binned, broadcast_if_small(cutoff_bins), ["source", "bin"])
        .groupBy("source", "gap", "priority")
        .agg(F.sum("size").alias("words"))
    )
    return _find_cutoff_rows(words_by_priority, "priority").selectExpr(
        "source", "priority AS cutoff", "2 * gap >= words AS inclusive"
    )


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return the first row per source where the running total of `words` exceeds `gap`.

    The returned `gap` is the remainder after subtracting the words of all preceding rows.
    """
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy(order_col)
    ) - F.col("words")
    return df.withColumn("gap", F.col("gap") - preceding_words).filter(
        "0 <= gap AND gap < words"
    )
