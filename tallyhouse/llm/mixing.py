"""Mix sources to target weights by upsampling or downsampling their documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sql import aggregate, scalar_aggregate
from tallyhouse.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    wrap_rows,
    column,
    unwrap_rows,
)
from tallyhouse.operators.ranking import running_totals
from tallyhouse.sources.scratch import Scratch, materialize

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text_column: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(column(text_column), F.lit(WORD_PATTERN)), F.lit(0)
    ).cast("long")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    budget_ratio: float = 1.0,
    max_repeats: float = 3.0,
    source_column: str = "source",
) -> DataFrame:
    """Compute the ``source_size``, ``weight``, ``target`` size and sampling ``rate`` of each ``source``.

    A budget of ``budget_ratio`` times the corpus size is allocated by weight. Each target is capped at
    ``max_repeats`` times the source size. Any excess is redistributed to the other sources by weight, or left
    unused if all are capped.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to the sources in code point order. Null is treated as a separate source and sorts last. A null
    size counts as 0, and a source of size 0 has a target and rate of 0. Sources are never collected to the
    driver, so there is no limit on their cardinality.
    """
    if (
        budget_ratio < 0
        or max_repeats < 0
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("weights, share and max_repeats must not be negative")
    doc_sizes = docs.select(column(source_column).alias("source"), size.alias("size"))
    with Scratch(docs.sparkSession) as scratch:
        sources = scratch.materialize(
            aggregate(doc_sizes, ["source"], source_size="coalesce(sum(size), 0)")
        )
        weighted = _with_weights(sources, weights).withColumn(
            "ceiling", F.col("source_size") * float(max_repeats)
        )
        # Water-filling: sources reach their caps in order of ceiling / weight. Treating each prefix of that order
        # as capped gives a candidate allocation per unit weight for the rest; the correct one is the maximum.
        cumulative = running_totals(
            weighted.filter("weight > 0").withColumn(
                "full_at", F.expr("ceiling / weight")
            ),
            ["full_at", "source"],
            {"ceilings": "ceiling", "weights": "weight"},
        )
        with_budget = cumulative.withColumn(
            "budget",
            scalar_aggregate(sources, "sum(source_size)") * float(budget_ratio),
        )
        size_per_weight = scalar_aggregate(
            with_budget,
            "max((budget - (ceilings - ceiling)) / (weights_overall - weights + weight))",
        )
        targets = weighted.withColumn(
            "target",
            F.least(
                "ceiling", F.coalesce(size_per_weight, F.lit(0.0)) * F.col("weight")
            ),
        )
        rate = F.when(
            F.col("source_size") > 0,
            F.least(F.expr("target / source_size"), F.lit(float(max_repeats))),
        )
        return materialize(
            targets.drop("ceiling").withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        )


def with_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's number of ``copies`` and the ``source_size``, ``target`` and ``rate`` of its source.

    The copy count is the rate, stochastically rounded using a hash of the seed and id. It is therefore the same
    across reruns and for rows of a source with equal or null ids. Sources missing from ``rates`` get zero copies.
    Existing columns with the same names are overwritten.
    """
    rate_lookup = rates.selectExpr(
        "struct(source) AS key", "source_size", "target", "rate"
    )
    with_rates = join_lookup(
        docs, F.struct(column(source_column).alias("source")), rate_lookup
    )
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), column(id_column)), 11
    ) / float(2**53)
    rate = F.coalesce("rate", F.lit(0.0))
    return with_rates.withColumn(
        "copies", F.floor(rate) + (uniform_hash < rate - F.floor(rate)).cast("long")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column | None = None,
    budget_ratio: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Resample the corpus, replicating each document by its ``with_copy_counts`` count and preserving the schema.

    ``size`` is a document's token count and defaults to the word count of ``text``. Empty input gives empty output.
    Documents are never split, so a source dominated by a few very long ones can miss its target by their size.
    """
    rates = compute_sampling_rates(
        docs,
        weights,
        word_count() if size is None else size,
        budget_ratio,
        max_repeats,
        source_column,
    )
    with_counts = with_copy_counts(
        wrap_rows(docs, doc_id=column(id_column), source=column(source_column)),
        rates,
        seed,
    )
    return unwrap_rows(
        with_counts.filter("copies > 0").selectExpr(
            "row", "explode(sequence(1L, copies))"
        ),
        {},
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    numbered = running_totals(
        sources, [F.col("source").asc_nulls_last()], {"number": "1"}
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return numbered.select(
        "source",
        "source_size",
        F.get(weight_array, F.expr(f"int((number - 1) % {len(weights)})")).alias(
            "weight"
        ),
    )
