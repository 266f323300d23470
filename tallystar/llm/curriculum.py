"""Mix sources using weights that change during training, and sort the documents into training order.

A source's schedule lists its weights at evenly spaced steps from the start to the end of training, with linear
interpolation in between. Its integral is the source's cumulative demand in words. Each source's documents follow
a seeded order that repeats every epoch, and a document is sampled at the step where the demand reaches its
midpoint. The total demand across all sources at that step is the document's training position.

Only IDs and sizes are shuffled until the final stage. Skewed sources are summed over range partitions rather
than in a single task, and the source table is never collected or explicitly broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    flatten,
    floor,
    least,
    lit,
    regexp_count,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.llm.documents import (
    WORD_PATTERN,
    drop_null_doc_ids,
    named,
    sanitized_text,
)
from tallystar.operators.ranking import running_totals
from tallystar.sources.storage import materialize

# Sum across sources as decimals so that results do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(38,12)"


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``share`` times the corpus word count, using each document at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def build_linear_schedules(
    docs: DataFrame, mean_weights: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Build linear schedules that start all sources at the same weight and average to ``mean_weights``.

    Weights are assigned round-robin to the sources in code point order, with nulls last.
    """
    ranked_sources = running_totals(
        docs.select("source").distinct(), [asc_nulls_last("source")], {"place": lit(1)}
    )
    mean_weight = lit([float(weight) for weight in mean_weights])[
        (col("place") - 1) % len(mean_weights)
    ]
    start_weight = lit(float(min(mean_weights)))
    return ranked_sources.select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def _cumulative_integral(column: str) -> Column:
    """Return the cumulative trapezoidal integral of an array column, with unit spacing between points."""
    return expr(
        f"aggregate(sequence(1, size({column}) - 1), array(0D),"
        f" (areas, k) -> array_append(areas, areas[k - 1] + ({column}[k - 1] + {column}[k]) / 2))"
    )


def _exact_sum(column: Column | str) -> Column:
    return zeroifnull(
        F.sum(
            (col(column) if isinstance(column, str) else column).cast(
                _EXACT_DECIMAL_TYPE
            )
        )
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight, redistributing the budget until no source exceeds its ``limit``."""
    words_per_weight = 0.0
    while True:
        is_capped = col("limit") < col("weight") * words_per_weight
        limit_sum = _exact_sum(when(is_capped, col("limit")))
        weight_sum = _exact_sum(when(~is_capped, col("weight")))
        capped_words, uncapped_weight = map(
            float, sources.agg(limit_sum, weight_sum).first()
        )
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = (budget - capped_words) / uncapped_weight


def _compute_source_demands(
    doc_sizes: DataFrame, schedules: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target``, plus per-source and total ``rates`` (words per step) and cumulative demand."""
    source_weights = schedules.groupBy(struct("source").alias("origin")).agg(
        F.max(col("weights").cast("array<double>")).alias("weights")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
        .withColumn(
            "weights",
            expr(
                "if(size(weights) = 1, concat(weights, weights), nullif(weights, array()))"
            ),
        )
        .withColumn(
            "weight",
            zeroifnull(
                element_at(_cumulative_integral("weights"), -1)
                / (array_size("weights") - 1)
            ),
        )
        .withColumn("limit", col("source_size") * config.max_epochs)
    )
    sources = materialize(sources, "mix-sources")
    total_words, max_points, min_points, n_invalid = sources.selectExpr(
        "zeroifnull(sum(source_size))",
        "nvl(max(array_size(weights)), 2)",
        "nvl(min(array_size(weights)), 2)",
        "count_if(exists(weights, weight -> weight IS NULL OR weight < 0 OR weight >= double('inf')))",
    ).first()
    if n_invalid or min_points < max_points:
        raise ValueError(
            "all schedules must have the same number of weights, each finite and not negative"
        )

    target = least(
        col("limit").cast("double"),
        col("weight") * _solve_words_per_weight(sources, total_words * config.share),
    )
    rates = expr(
        "transform(weights, at -> try_divide(at * target, weight * (size(weights) - 1)))"
    )
    demands = sources.withColumn("target", target).withColumn("rates", rates)
    total_rates = demands.agg(
        *(_exact_sum(col("rates")[point]) for point in range(max_points))
    ).first()
    return demands.withColumn("all_rates", lit(list(map(float, total_rates)))).select(
        "origin",
        "source_size",
        "target",
        "rates",
        "all_rates",
        _cumulative_integral("rates").alias("demand"),
        _cumulative_integral("all_rates").alias("all_demand"),
    )


def _words_to_step(words: Column) -> Column:
    """Return the fractional step at which a source's demand reaches ``words``, solving a quadratic within the step."""
    step = (
        least(
            size(F.filter("demand", lambda demand: demand < words)), size("demand") - 1
        )
        - 1
    )
    rate = col("rates")[step]
    remaining_words = words - col("demand")[step]
    slope = col("rates")[step + 1] - rate
    return step + zeroifnull(
        try_divide(
            2 * remaining_words,
            rate + sqrt(F.abs(rate * rate + 2 * slope * remaining_words)),
        )
    )


def _step_to_position(moment: Column) -> Column:
    """Return the cumulative word demand across all sources at the fractional step ``moment``."""
    step = least(floor(moment), size("all_rates") - 2)
    rate = col("all_rates")[step]
    elapsed = moment - step
    slope = col("all_rates")[step + 1] - rate
    return floor(col("all_demand")[step] + elapsed * (rate + slope * elapsed / 2))


def _fingerprint() -> Column:
    """Hash the source and text to distinguish rows that share an ID."""
    return xxhash64("source", "text")


def _build_plan(docs: DataFrame, schedules: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = drop_null_doc_ids(docs).select(
        "doc_id",
        _fingerprint().alias("fingerprint"),
        struct("source").alias("origin"),
        word_count.alias("size"),
    )
    doc_sizes = materialize(doc_sizes, "document-sizes")
    sort_keys = [
        xxhash64(lit(config.seed), "doc_id"),
        col("doc_id"),
        col("fingerprint"),
    ]
    cumulative_sizes = running_totals(
        doc_sizes, sort_keys, {"through": col("size")}, ["origin"]
    )
    midpoint = col("through") - col("size") / 2
    epoch_midpoints = array(
        *(midpoint + epoch * col("source_size") for epoch in range(config.max_epochs))
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda words: (words < col("target")) & (col("size") > 0)
    )
    return (
        cumulative_sizes.join(
            materialize(
                _compute_source_demands(doc_sizes, schedules, config), "mix-demands"
            ),
            "origin",
        )
        .withColumn(
            "positions",
            transform(transform(sampled_midpoints, _words_to_step), _step_to_position),
        )
        .withColumn("taken", col("size") * size("positions"))
    )


def plan_mix(
    docs: DataFrame, schedules: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan: the number of words sampled from each document and its training ``positions``.

    ``schedules`` has a ``source`` column and a ``weights`` array; a single weight means a constant schedule. Each
    output row has ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and the words
    ``taken`` including repeats. Documents are never split, so a source deviates from its target by at most half
    a document. The result is deterministic for the same rows and seed.

    A null source is treated like any other. A source without a schedule has a target of 0, and a source with
    multiple schedules uses the greatest. Null or empty text has size 0 and is never sampled. Duplicate rows
    are counted separately, and rows with a null ID are dropped.
    """
    plan = _build_plan(docs, schedules, config)
    return plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", "taken", "positions"
    )


def sort_in_training_order(
    docs: DataFrame,
    schedules: DataFrame,
    config: MixConfig = MixConfig(),
    shards: int | None = None,
) -> DataFrame:
    """Return the full ``docs`` row for each sample in :func:`plan_mix`, sorted by position and then by ID.

    Positions are word offsets, so equal-width ranges produce balanced shards without sampling for partition
    boundaries. ``shards`` defaults to the session's number of shuffle partitions.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples = (
        _build_plan(docs, schedules, config)
        .filter("taken > 0")
        .groupBy("doc_id", "fingerprint")
    )
    samples = materialize(
        samples.agg(flatten(collect_list("positions")).alias("positions")), "draws"
    )
    words_per_shard = math.ceil(
        ((samples.agg(F.max(array_max("positions"))).first()[0] or 0) + 1) / shards
    )
    return (
        docs.select(
            "doc_id",
            _fingerprint().alias("fingerprint"),
            struct(*map(named, docs.columns)).alias("row"),
        )
        .join(samples.hint("shuffle_hash"), ["doc_id", "fingerprint"])
        .dropDuplicates(["doc_id", "fingerprint"])
        .select("row", explode("positions").alias("position"))
        .repartitionById(shards, expr(f"int(position DIV {words_per_shard})"))
        .sortWithinPartitions("position", "row.doc_id")
        .select("row.*")
    )
