"""Mix sources to target weights using capped water-filling, with DataFrame functions only.

Each source gets a weighted share of the word budget, capped at ``max_epochs`` times its size. The excess from
capped sources is redistributed to the others by weight. A target of 1.4 epochs means that every document is
sampled once, and those with the lowest seeded hashes (``draw``) are sampled again until the target is met.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillage.llm.storage import workspace
from tillage.llm.words import word_count
from tillage.operators.frames import alias_columns, sum_or_zero
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize
from tillage.operators.sizing import HotKeys
from tillage.operators.timelines import with_window_measures, position

_DRAW_BITS, _DIGIT_BITS = 56, 8

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""
    _validate_weights([*weights.values(), default_weight])
    return lambda sources: sources.withColumn(
        "weight",
        F.coalesce(
            *[
                F.when(F.col("source").eqNullSafe(name), w)
                for name, w in weights.items()
            ],
            F.lit(default_weight),
        ),
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.col("source").isNull())
        ranked = with_window_measures(
            flagged, [], ["is_null", "source"], place=position()
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.get(F.lit(list(map(float, weights))), weight_index).alias("weight"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that determines the number of copies of each document.

    Attributes:
        sizes: each document's ``doc_id``, ``source``, ``size`` in words and ``draw`` (sampling hash).
        sources: each source's ``source_size``, ``weight``, ``target``, ``whole_epochs`` and ``cutoff``.
            Documents whose hash is below the cutoff get one extra copy.
    """

    sizes: DataFrame
    sources: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per document."""
        planned = self._with_copies(self.sizes).withColumn(
            "taken", F.col("size") * F.col("copies")
        )
        return planned.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the planned ``docs`` unchanged, each repeated by its number of copies."""
        rows = self._with_copies(
            docs.select(
                "source",
                *alias_columns(draw=_sampling_hash(self.seed), row=F.struct("*")),
            )
        )
        return rows.select(
            "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            self.sources,
            ["source"],
            "inner",
            null_safe=True,
            hot_keys=HotKeys(self.sizes),
        )
        return joined.withColumn(
            "copies",
            F.col("whole_epochs") + (F.col("draw") < F.col("cutoff")).cast("bigint"),
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the total word count of ``docs``.

    Documents are counted and sampled without truncation, so a source misses its target by at most half its
    largest document. No document is sampled more than ``ceil(max_epochs)`` times. If the caps sum to less than
    the budget, every weighted source gets its cap. The result is deterministic regardless of partitioning.

    A null source is treated as a separate source. Null or empty text has size 0. Rows with the same id and text
    all count and get the same number of copies, like one larger document. Ids may be null. Empty input produces
    an empty mix. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as scope:
        sizes = scope.keep(
            docs.select(
                "doc_id",
                "source",
                *alias_columns(size=word_count("text"), draw=_sampling_hash(seed)),
            )
        )
        sources = materialize(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(
            weighting(sources).withColumn("weight", F.col("weight").cast("double"))
        )
        sources = sources.withColumn(
            "target", _allocate_targets(sources, budget, max_epochs)
        )
        target_words = F.round("target").cast("bigint")
        source_size = F.greatest("source_size", F.lit(1))
        cutoffs = _find_sampling_cutoffs(
            sizes, sources.select("source", (target_words % source_size).alias("quota"))
        )
        source_plan = lookup_join(
            sources, cutoffs, ["source"], null_safe=True
        ).withColumns(
            {
                "whole_epochs": F.call_function("div", target_words, source_size),
                "cutoff": F.zeroifnull("cutoff"),
            }
        )
        return MixPlan(sizes, scope.keep(source_plan), seed)


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be given, finite and not negative")


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )


def _allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Compute each source's target. Each iteration clamps sources to their cap and redistributes the excess."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = weight * words_per_weight > cap
        total_words, n_clamped, clamped_words, unclamped_weight = sources.agg(
            sum_or_zero("source_size"),
            F.count_if(is_clamped),
            sum_or_zero(F.when(is_clamped, F.col("source_size"))),
            # Sum as decimal so the result does not depend on row order.
            sum_or_zero(F.when(~is_clamped, weight.cast("decimal(38,18)"))),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return F.least(cap, weight * words_per_weight)
        next_words_per_weight = (
            budget * total_words - max_epochs * clamped_words
        ) / float(unclamped_weight)
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_clamped = n_clamped


def _find_sampling_cutoffs(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """For each source with a ``quota``, find the hash cutoff whose sampled word count is closest to it.

    Uses radix selection: each pass sums the word counts for the 256 values of the next hash digit. Documents are
    never shuffled or sorted, so this scales to sources of any size.
    """
    search_state = quotas.filter("quota > 0").withColumn(
        "prefix", F.lit(0).cast("bigint")
    )
    hot_keys = HotKeys(sizes)
    words_before = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - F.col("words")
    for shift in reversed(range(0, _DRAW_BITS, _DIGIT_BITS)):
        matches_prefix = F.shiftright("draw", shift + _DIGIT_BITS) == F.col("prefix")
        histogram = (
            lookup_join(
                sizes,
                search_state,
                ["source"],
                "inner",
                null_safe=True,
                condition=matches_prefix,
                hot_keys=hot_keys,
            )
            .groupBy("source", "quota", F.shiftright("draw", shift).alias("prefix"))
            .agg(
                *alias_columns(
                    words=F.sum("size"), lowest=F.min("draw"), highest=F.max("draw")
                )
            )
        )
        search_state = materialize(
            histogram.withColumn("quota", F.col("quota") - words_before).filter(
                "quota >= 0 AND quota < words"
            )
        )
        if search_state.filter("lowest < highest").isEmpty():
            break
    return search_state.select(
        "source", F.expr("lowest + IF(2 * quota >= words, 1, 0)").alias("cutoff")
    )
