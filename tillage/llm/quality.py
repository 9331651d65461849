"""Quality rules with risk-controlled thresholds (Angelopoulos et al., 2021, "Learn then Test").

Each rule has a baseline cutoff. Candidates are fixed in advance, and each scales all cutoffs by one *leniency* factor.
Labelled documents are used only as a holdout set: within each stratum, a candidate is certified if the exact
binomial upper bound on its false rejection rate (the fraction of good documents rejected) is within the limit.

Two multiple-testing corrections make the guarantee hold for all strata and candidates simultaneously. The error
rate is split across strata (Bonferroni). Within a stratum the candidates are nested, so fixed-sequence testing
applies, starting from the most lenient, and needs no further split. Any certified candidate may then be chosen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.binomial import clopper_pearson_upper_bound
from tillage.llm.bitmaps import build_membership_filter
from tillage.llm.signals import SIGNALS, text_signals
from tillage.llm.storage import limit_arrow_batch_size, workspace
from tillage.operators.frames import alias_columns, sum_columns
from tillage.operators.joins import lookup_join
from tillage.operators.scratch import materialize, materialize_counted


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``measure``, an SQL expression over the ``SIGNALS``, is above the cutoff."""

    name: str
    measure: str
    customary_cutoff: float

    def severity(self) -> Column:
        """Return the minimum leniency at which a document passes this rule."""
        return F.zeroifnull(F.expr(self.measure) / self.customary_cutoff)


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.1),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.3),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.2),
    Rule("capitals", "try_divide(n_upper_words, n_words)", 0.2),
    Rule("letterless_words", "try_divide(n_letterless_words, n_words)", 0.2),
    Rule("word_length", "try_divide(word_chars, n_words)", 10),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds for the base rules, which always apply, and risk limits for the calibrated rules.

    Attributes:
        min_words: minimum word count required by the base rules.
        max_repeated_percent: maximum percentage of words in repeated windows allowed by the base rules.
        max_false_rejection: maximum fraction of a stratum's good documents, among those that pass the base
            rules, that the calibrated rules may reject.
        error_rate: probability, over the sampling of labelled documents, that any stratum exceeds that limit.
        stratum: column to stratify by; each value is calibrated separately.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_false_rejection: float = 0.05
    error_rate: float = 0.05
    stratum: str = "lang"
    rules: Sequence[Rule] = RULES
    leniencies: Sequence[float] = (
        8.0,
        6.0,
        5.0,
        4.0,
        3.5,
        3.0,
        2.5,
        2.0,
        1.5,
        1.25,
        1.0,
    )

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeated_percent * n_words
        )

    def worst_rule(self) -> Column:
        """Return the ``severity`` and ``name`` of each document's highest-severity rule."""
        severities = [
            F.struct(*alias_columns(severity=rule.severity(), name=F.lit(rule.name)))
            for rule in self.rules
        ]
        return F.array_max(F.array(*severities))


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Evaluate the quality rules and return each document's ``doc_id``, ``SIGNALS``, ``base_failed`` and ``kept``.

    These columns are followed by ``failed_rule`` and the ``leniency`` and ``risk_bound`` of the document's stratum.
    If no candidate is certified, those three are null and only the base rules apply.

    Signals are computed on the full text. Null or empty text has no words and fails the base rules. A value equal
    to a cutoff passes. Null is a valid stratum. Each input row produces one output row, including duplicates and
    rows with a null id, and empty input produces no rows. Other columns are ignored.

    Args:
        labels: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Null labels are ignored, and an id with
            both labels counts as good.
    """
    signals = materialize(_compute_signals(docs, policy))
    evaluated = _apply_thresholds(
        signals, _fit_thresholds(signals, labels, policy), policy
    )
    return evaluated.select(
        "doc_id",
        *SIGNALS,
        "base_failed",
        "kept",
        "failed_rule",
        "leniency",
        "risk_bound",
    )


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged.

    Signals are computed twice for labelled documents to avoid materializing or shuffling any text.
    """
    labelled = docs.filter(
        build_membership_filter(labels, F.col("doc_id").cast("string"))
    )
    thresholds = _fit_thresholds(
        materialize(_compute_signals(labelled, policy)), labels, policy
    )
    evaluated = _apply_thresholds(
        _compute_signals(docs, policy, F.struct("*").alias("row")), thresholds, policy
    )
    return evaluated.filter("kept").select("row.*")


def calibrate(holdout: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Compute each stratum's ``leniency`` and ``risk_bound`` from its documents' ``severity`` and ``is_good``.

    Selects the most accurate certified candidate, breaking ties by highest leniency. Strata with too few good
    documents to certify any candidate are pooled into one test and flagged ``is_pooled``, so the guarantee holds
    only for their union. Strata without a certified candidate are omitted.
    """
    is_good = F.col("is_good")
    is_rejected = F.col("severity") > F.col("leniency")
    conditions = {
        "good": is_good,
        "good_rejected": is_good & is_rejected,
        "bad_rejected": ~is_good & is_rejected,
    }
    candidates = holdout.withColumn(
        "leniency", F.explode(F.lit(sorted(set(map(float, policy.leniencies)))))
    )
    counts, n_candidates = materialize_counted(
        candidates.groupBy("stratum", "leniency").agg(
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
        )
    )
    error_rate = policy.error_rate / max(1, n_candidates // len(set(policy.leniencies)))

    is_pooled = F.pow(1 - policy.max_false_rejection, "good") > error_rate
    counts = counts.withColumns(
        {"is_pooled": is_pooled, "tested_as": F.when(~is_pooled, F.col("stratum"))}
    )
    group_keys = ["is_pooled", "tested_as"]
    bound_udf = F.udf(
        lambda n_rejected, n_good: clopper_pearson_upper_bound(
            n_rejected, n_good, error_rate
        ),
        "double",
        useArrow=True,
    )
    gain = (F.col("bad_rejected") - F.col("good_rejected")).alias("gain")
    candidate_stats = counts.groupBy(*group_keys, "leniency").agg(
        *sum_columns(*conditions)
    )
    candidate_stats = materialize(
        candidate_stats.withColumn("risk_bound", bound_udf("good_rejected", "good"))
    )
    certified = candidate_stats.filter(
        F.col("risk_bound") <= policy.max_false_rejection
    )
    selected = certified.groupBy(*group_keys).agg(
        F.max(F.struct(gain, "leniency", "risk_bound")).alias("best")
    )
    strata = lookup_join(
        counts.select("stratum", *group_keys).distinct(),
        selected,
        group_keys,
        "inner",
        null_safe=True,
    )
    return strata.select("stratum", "best.leniency", "best.risk_bound", "is_pooled")


def _compute_signals(
    docs: DataFrame, policy: QualityPolicy, *passthrough_cols: Column
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    derived_cols = alias_columns(
        stratum=F.col(policy.stratum),
        text_hash=F.xxhash64("text"),
        signals=text_signals("text"),
    )
    return (
        docs.select("doc_id", *derived_cols, *passthrough_cols)
        .select("*", "signals.*")
        .drop("signals")
    )


def _fit_thresholds(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    with workspace(signals.sparkSession) as scope:
        return scope.keep(calibrate(_build_holdout(signals, labels, policy), policy))


def _apply_thresholds(
    signals: DataFrame, thresholds: DataFrame, policy: QualityPolicy
) -> DataFrame:
    worst_rule = policy.worst_rule()
    failed_rule = F.when(worst_rule["severity"] > F.col("leniency"), worst_rule["name"])
    evaluated = lookup_join(signals, thresholds, ["stratum"], null_safe=True)
    evaluated = evaluated.withColumns(
        {"base_failed": policy.base_failed(), "failed_rule": failed_rule}
    )
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND failed_rule IS NULL")
    )


def _build_holdout(
    signals: DataFrame, labels: DataFrame, policy: QualityPolicy
) -> DataFrame:
    """Return labelled texts that pass the base rules, deduplicated because copies are not independent trials."""
    non_null_labels = labels.filter(F.col("quality").isNotNull())
    doc_labels = non_null_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good")
    )
    severity = policy.worst_rule()["severity"].alias("severity")
    scored = signals.filter(~policy.base_failed()).select(
        "doc_id", "stratum", "text_hash", severity
    )
    labelled = lookup_join(scored, doc_labels, ["doc_id"], "inner")
    return labelled.groupBy("stratum", "text_hash", "severity").agg(
        F.bool_or("is_good").alias("is_good")
    )
