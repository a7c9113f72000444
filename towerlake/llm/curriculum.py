"""Curriculum data mixing with source weights that vary over the course of training.

A source's *schedule* is a piecewise linear weight function, defined at evenly spaced knots (``moments``) from the start
of training to the end. Its integral determines the source's share of the budget, and its cumulative integral the number
of words required from the source so far. Each source's documents are concatenated in a seeded shuffle order that
repeats every epoch. Inverting the cumulative demand at the midpoint of each document copy gives its scheduled time, and
the cumulative demand of all sources at that time gives its position.

A document's size is its word count, split on ASCII whitespace. Null or empty texts have size 0 and are never sampled.
A null source is treated as a separate source, null ids are allowed, and rows are deduplicated on id, source and text.
Ties are broken by row hashes, so results are deterministic. Texts of any length are counted in full, other columns are
ignored or passed through, and empty input produces empty results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from towerlake.llm.batches import WHITESPACE, text_or_empty
from towerlake.llm.offsets import with_exclusive_prefix_sum
from towerlake.operators.joins import broadcast_if_small
from towerlake.sources.scratch import materialize, materialized

# These integrate to 5, 2 and 1. High-weight sources dominate early and low-weight sources ramp up towards the end.
DEFAULT_SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0, 2.0), (0.5, 1.0, 1.5))
_SORT_COLUMNS = ("position", "doc_id", "fingerprint", "epoch")


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a training data mix.

    Attributes:
        documents: One row per document with ``doc_id``, ``fingerprint``, ``size``, ``source_size``, its source's
            ``target`` and ``schedule``, and ``before``, its word offset within one epoch of its source.
        demand: The combined sampling rate of all sources at each schedule knot.
    """

    documents: DataFrame
    demand: list[float]

    def taken(self) -> DataFrame:
        """Materialize the training order and aggregate it per document.

        Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (the total words across the document's
        `copies`) and ``first_position`` (the position of its earliest copy, or null if it has none).
        """
        copies_by_doc = materialize(self._rows().orderBy(*_SORT_COLUMNS)).groupBy(
            _document_key()
        )
        totals = copies_by_doc.agg(
            F.sum("n_words").alias("taken"), F.min("position").alias("first_position")
        )
        joined = (
            self.documents.select("*", _document_key())
            .join(totals, "identity", "left")
            .fillna({"taken": 0})
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "first_position"
        )

    def copies(self) -> DataFrame:
        """Return the training order as ``doc_id``, ``epoch``, ``n_words`` and ``position``, range-sorted by position.

        ``position`` is the word offset in training at which the copy's midpoint is scheduled.
        ``n_words`` is the document's size, except that each source's last copy is truncated to meet the target.
        """
        return self._rows().orderBy(*_SORT_COLUMNS).drop("fingerprint")

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Return the full, untruncated row from ``docs`` for each planned copy, range-sorted by position."""
        copies = broadcast_if_small(
            materialize(self._rows().withColumnRenamed("doc_id", "planned_id"))
        )
        keyed_docs = docs.select(
            "doc_id", _fingerprint(), struct("*").alias("document")
        ).alias("row")
        join_condition = col("doc_id").eqNullSafe(col("planned_id")) & (
            col("row.fingerprint") == copies["fingerprint"]
        )
        joined = keyed_docs.join(copies, join_condition).select(
            "position", "doc_id", "row.fingerprint", "epoch", "document"
        )
        # Deduplicate with a window, which reuses the sort that the output already requires.
        row_number = F.row_number().over(
            Window.partitionBy(*_SORT_COLUMNS).orderBy("position")
        )
        deduplicated = (
            joined.repartitionByRange("position")
            .withColumn("repeat", row_number)
            .filter("repeat = 1")
        )
        return deduplicated.sortWithinPartitions(*_SORT_COLUMNS).select("document.*")

    def _rows(self) -> DataFrame:
        return self.documents.select("doc_id", "fingerprint", inline(self._copies()))

    def _copies(self) -> Column:
        target_words = F.round("target").cast("long")
        source_size = col("source_size")
        n_copies = (
            when(col("size") > 0, ceil((target_words - col("before")) / source_size))
            .otherwise(0)
            .cast("int")
        )

        def build_copy(_: Column, epoch: Column) -> Column:
            start = epoch * source_size + col("before")
            n_words = least("size", target_words - start)
            time = _inverse_cdf(
                (start + n_words / 2) / target_words, col("schedule"), len(self.demand)
            )
            position = floor(
                _integrate_rates([lit(rate) for rate in self.demand], time)
            )
            return struct(
                epoch.alias("epoch"),
                n_words.alias("n_words"),
                position.alias("position"),
            )

        return transform(array_repeat(lit(0), n_copies), build_copy)


def plan_mix(
    docs: DataFrame,
    schedules: (
        Sequence[Sequence[float]] | dict[str | None, Sequence[float]]
    ) = DEFAULT_SCHEDULES,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan how many times each document is sampled and where it appears in the training order.

    Args:
        schedules: Either a mapping from source to schedule, where omitted sources are not sampled, or a sequence of
            schedules assigned round-robin to the sources in code point order, nulls last. All schedules must have the
            same length, with at least two weights.
        budget: The number of words to sample, as a multiple of the total corpus size.
        max_epochs: Caps each source's target at this multiple of its size. The excess is redistributed by weight.
    """
    weight_lists = list(
        schedules.values() if isinstance(schedules, dict) else schedules
    )
    if (
        len({len(weights) for weights in weight_lists}) != 1
        or len(weight_lists[0]) < 2
        or min(map(min, weight_lists)) < 0
    ):
        raise ValueError(
            "schedules need the same two or more weights, none of them negative"
        )
    moments = len(weight_lists[0])
    documents = _plan_documents(docs, schedules, moments, budget, max_epochs, seed)
    scale = try_divide(
        col("size") * col("target"),
        col("source_size") * _mean_rate(col("schedule"), moments),
    )
    demand = documents.agg(
        *(F.sum(scale * col("schedule")[knot]) for knot in range(moments))
    ).first()
    # Round for determinism, since the last digits of a floating-point sum depend on summation order.
    return MixPlan(documents, [float(round(rate or 0)) for rate in demand])


@materialized
def _plan_documents(
    docs: DataFrame,
    schedules: Sequence | dict,
    moments: int,
    budget: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE}]+")).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", _fingerprint(), word_count.alias("size")
        ).distinct()
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_schedules(sources, schedules, moments))
    weight = _mean_rate(col("schedule"), moments)
    cap = col("source_size") * max_epochs
    target = least(
        cap.cast("double"), weight * _solve_water_filling(sources, weight, cap, budget)
    )
    targets = sources.select(
        col("source").alias("name"), "source_size", "schedule", target.alias("target")
    )

    sort_keys = [xxhash64("fingerprint", lit(seed)), col("doc_id")]
    doc_offsets = with_exclusive_prefix_sum(
        doc_sizes, col("source"), sort_keys, col("size"), "before"
    )
    return doc_offsets.join(targets, col("source").eqNullSafe(col("name"))).drop(
        "name", "source"
    )


def _with_schedules(
    sources: DataFrame, schedules: Sequence | dict, moments: int
) -> DataFrame:
    def to_array_literal(weights: Sequence[float]) -> Column:
        return array(*(lit(float(weight)) for weight in weights))

    if isinstance(schedules, dict):
        cases = (
            when(col("source").eqNullSafe(name), to_array_literal(weights))
            for name, weights in schedules.items()
        )
        return sources.withColumn(
            "schedule", coalesce(*cases, to_array_literal([0] * moments))
        )
    ranked = with_exclusive_prefix_sum(
        sources, lit(0), [col("source").asc_nulls_last()], lit(1), "rank"
    )
    return ranked.withColumn(
        "schedule",
        array(*map(to_array_literal, schedules))[col("rank") % len(schedules)],
    )


def _solve_water_filling(
    sources: DataFrame, weight: Column, cap: Column, budget: float
) -> float:
    """Return the number of words per unit of weight at which the capped targets sum to the budget."""
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total_size, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38,12)"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_level := (budget * total_size - capped_words)
                / float(uncapped_weight)
            )
            <= level
        ):
            return level
        level = next_level


def _fingerprint() -> Column:
    return xxhash64(
        col("doc_id"), col("source").isNull(), "source", text_or_empty()
    ).alias("fingerprint")


def _document_key() -> Column:
    """Return the unique key of a planned document. Using a struct lets joins match even when the id is null."""
    return struct("doc_id", "fingerprint").alias("identity")


def _mean_rate(schedule: Column, moments: int) -> Column:
    return _cumulative_integrals([schedule[knot] for knot in range(moments)])[-1]


def _cumulative_integrals(rates: list[Column]) -> list[Column]:
    """Return the cumulative integral at each knot, with training time normalized to [0, 1]."""
    areas = ((left + right) / (2 * (len(rates) - 1)) for left, right in pairwise(rates))
    return list(accumulate(areas, initial=lit(0.0)))


def _integrate_rates(rates: list[Column], time: Column) -> Column:
    """Integrate the piecewise linear rates from 0 to ``time``."""
    step = 1 / (len(rates) - 1)
    durations = [
        greatest(least(time - segment * step, lit(step)), lit(0.0))
        for segment in range(len(rates) - 1)
    ]
    return sum(
        dt * (left + (right - left) * dt / (2 * step))
        for dt, (left, right) in zip(durations, pairwise(rates))
    )


def _inverse_cdf(fraction: Column, schedule: Column, moments: int) -> Column:
    """Return the time at which a schedule reaches ``fraction`` of its total, by solving a quadratic on one segment."""
    rates = [schedule[knot] for knot in range(moments)]
    step = 1 / (moments - 1)
    integrals = _cumulative_integrals(rates)
    target_area = fraction * integrals[-1]
    roots = []
    for segment, (left, right) in enumerate(pairwise(rates)):
        remainder = target_area - integrals[segment]
        rate_at_root = sqrt(
            greatest(left * left + 2 * (right - left) * remainder / step, lit(0.0))
        )
        roots.append(
            when(
                target_area <= integrals[segment + 1],
                segment * step + try_divide(2 * remainder, left + rate_at_root),
            )
        )
    return coalesce(*roots, lit(1.0))
