"""Language identification with span-level labels for mixed-language text.

Each word's candidates are limited to the languages that use its script, then scored with Naive Bayes over letter
unigrams and trigrams. Viterbi decoding finds the best label sequence for the whole text, with a penalty for each
language switch.

This only ranks the languages the model was trained on. To detect text in any other language, its per-letter
likelihood is compared with a baseline from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.arrays import (
    clean_text,
    to_list_array,
    map_texts,
    offsets_to_row_indices,
    to_struct_array,
    slice_by_bytes,
)
from tillage.llm.scripts import OTHER_SCRIPT, LetterRuns, script_table
from tillage.llm.storage import limit_arrow_batch_size
from tillage.llm.viterbi import viterbi

UNDETERMINED = "und"

# The model stores one weight per language and feature, so these limits cap its size at 64 MiB.
MAX_LANGUAGES = 256
FEATURE_BITS = 16

# A language is a candidate for any script that accounts for more than this fraction of its letters.
MIN_SCRIPT_SHARE = 0.02

# Interpolation weight of the pooled distribution in each language's feature frequencies, used to smooth rare features.
POOLED_SHARE = 0.02

# Cap on a single word's evidence against a candidate, in nats, so that a proper name does not start a new span.
MAX_WORD_EVIDENCE = 6.0

_EXCLUDED_SCORE = -1e4
_SCORING_BYTES, _DECODING_BYTES = 2**20, 2**23
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang_pred``, ``score`` and ``spans``, based only on its full text.

    ``lang_pred`` is the language whose spans contain the most letters; ties go to the language with more training
    documents. ``score`` is that language's fraction of the letters multiplied by the probability that its spans are
    labelled correctly. Each span has a ``start`` and an exclusive ``end`` in code points, and a ``lang``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is empty. Words in
    a script with no candidate languages form ``und`` spans. A text with only such words gets the most common
    language with score 0. Each input row produces one output row, including duplicates and rows with a null id.
    Empty input produces empty output. Other columns are ignored. No shuffle is required.
    """
    return _predict_languages(docs, "doc_id", model, switch_penalty).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.3,
    switch_penalty: float = 10.0,
    max_shortfall: float = 1.5,
) -> DataFrame:
    """Keep the rows that ``identify_languages`` assigns to one of ``languages`` with at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all languages in the model. An empty model keeps no rows.

    Args:
        max_shortfall: how far the log-likelihood of the predicted language's spans may fall below its training
            baseline, in nats per letter. This rejects gibberish and unknown languages even in a known script, unless
            their spelling closely resembles a known language.
    """
    predictions = _predict_languages(
        docs, F.struct("*").alias("row"), model, switch_penalty, with_shortfall=True
    )
    allowed_languages = list(model.languages if languages is None else languages)
    is_confident = (F.col("found.score") >= min_score) & (
        F.col("found.shortfall") <= max_shortfall
    )
    return predictions.filter(
        F.col("found.lang_pred").isin(allowed_languages) & is_confident
    ).select("row.*")


def fit_language_model(docs: DataFrame, docs_per_language: int = 4000) -> LanguageModel:
    """Train on the ``text`` of rows with a non-null ``lang``. Return an empty model if there are none.

    Args:
        docs_per_language: languages with more rows are downsampled by text hash to about this many full documents.
            Duplicate texts are counted once.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", clean_text("text").alias("text")
    )
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = [lang for lang, _ in doc_counts]
    script_lookup = script_table()
    totals = np.zeros((len(languages), 2**FEATURE_BITS + OTHER_SCRIPT + 1))

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                counts = _count_features(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), script_lookup
                )
                features = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": languages.index(lang) * len(counts) + features,
                        "n": counts[features],
                    }
                )

    if languages:
        sample_rates = F.create_map(
            *[
                F.lit(value)
                for lang, n in doc_counts
                for value in (lang, docs_per_language / n)
            ]
        )
        sample = labelled.filter(
            F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
            < sample_rates[F.col("lang")]
        )
        cells = (
            sample.distinct()
            .mapInArrow(count_partition_features, "cell bigint, n bigint")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        totals.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return LanguageModel.from_counts(
        languages, *np.hsplit(totals, [2**FEATURE_BITS]), script_lookup
    )


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model for language identification.

    Attributes:
        languages: language names, most common first.
        weights: log-likelihood ratios against the pooled distribution, indexed by feature and language.
        pooled: log frequency of each feature across all languages.
        typical: each language's baseline, the mean log frequency of the features in its training data.
        candidates: mask of which languages use each script, indexed by script and language.
        table: lookup table from code point to script.
    """

    languages: Sequence[str]
    weights: np.ndarray
    pooled: np.ndarray
    typical: np.ndarray
    candidates: np.ndarray
    table: np.ndarray

    @classmethod
    def from_counts(
        cls,
        languages: Sequence[str],
        feature_counts: np.ndarray,
        script_counts: np.ndarray,
        script_lookup: np.ndarray,
    ) -> LanguageModel:
        totals = np.maximum(feature_counts.sum(axis=1, keepdims=True), 1)
        frequencies = feature_counts / totals
        pooled = frequencies.sum(axis=0) / max(len(languages), 1)
        # A pseudocount of 0.5 reduces the influence of features seen only once or twice.
        smoothing = 0.5 * max(len(languages), 1) / max(feature_counts.sum(), 1)
        ratios = (
            (1 - POOLED_SHARE) * frequencies + POOLED_SHARE * pooled + smoothing
        ) / (pooled + smoothing)
        candidates = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )
        # Use leave-one-out estimates so the baseline reflects unseen text.
        held_out = (
            (1 - POOLED_SHARE) * np.maximum(feature_counts - 1, 0) / totals
            + POOLED_SHARE * pooled
            + smoothing
        )
        baseline = (frequencies * np.log(held_out)).sum(axis=1)
        weights = np.ascontiguousarray(np.log(ratios).T, np.float32)
        return cls(
            languages,
            weights,
            np.log(pooled + smoothing, dtype=np.float32),
            baseline,
            candidates.T,
            script_lookup,
        )

    def predict(
        self, texts: pa.Array, switch_penalty: float, with_shortfall: bool = False
    ) -> pa.StructArray:
        names = pa.array([*self.languages, UNDETERMINED])
        unknown_id = len(self.languages)
        words = LetterRuns.of(texts, self.table)
        row_ids = offsets_to_row_indices(words.offsets)
        lengths = np.diff(words.letter_offsets)
        labels = np.full(len(row_ids), unknown_id)
        doc_labels = np.full(len(texts), unknown_id)
        score = np.zeros(len(texts))
        if self.languages and len(row_ids):
            scores = self.word_scores(words)
            has_candidates = self.candidates.any(axis=1)[words.scripts]
            labels = np.where(
                has_candidates,
                viterbi(scores, words.offsets, switch_penalty),
                unknown_id,
            )
            letter_counts = np.bincount(
                row_ids * len(names) + labels, lengths, len(texts) * len(names)
            ).reshape(len(texts), -1)
            doc_labels = np.where(
                letter_counts.any(axis=1),
                letter_counts[:, :unknown_id].argmax(axis=1),
                unknown_id,
            )
            matches_doc_label = labels == doc_labels[row_ids]
            log_likelihoods = np.array(
                [
                    np.bincount(row_ids, lang_scores * matches_doc_label, len(texts))
                    for lang_scores in scores
                ]
            )
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
            confidence = odds[
                doc_labels % unknown_id, np.arange(len(texts))
            ] / odds.sum(axis=0)
            score = (
                confidence
                * letter_counts[:, :unknown_id].max(axis=1)
                / np.maximum(letter_counts.sum(axis=1), 1)
            )

        span_keys = row_ids * len(names) + labels
        first_words = np.flatnonzero(np.diff(span_keys, prepend=-1))
        last_words = np.flatnonzero(np.diff(span_keys, append=-1))
        ends = words.starts[last_words] + lengths[last_words]
        spans = to_struct_array(
            start=words.starts[first_words],
            end=ends,
            lang=names.take(labels[first_words]),
        )
        spans_by_text = to_list_array(
            np.searchsorted(first_words, words.offsets), spans
        )
        fields = {
            "lang_pred": names.take(doc_labels),
            "score": score,
            "spans": spans_by_text,
        }
        if with_shortfall:
            is_scored = (labels == doc_labels[row_ids]) & (labels != unknown_id)
            shortfalls = (
                self.word_shortfalls(words, labels % unknown_id)
                if self.languages
                else 0
            )
            scored_letters = np.bincount(row_ids, lengths * is_scored, len(texts))
            fields["shortfall"] = np.bincount(
                row_ids, shortfalls * is_scored, len(texts)
            ) / np.maximum(scored_letters, 1)
        return to_struct_array(**fields)

    def word_shortfalls(self, words: LetterRuns, labels: np.ndarray) -> np.ndarray:
        """Return how far each word's log-likelihood falls below the baseline of its assigned language, in nats."""
        shortfalls = np.empty(len(labels))
        chunk_size = _SCORING_BYTES // 128
        for start in range(0, len(labels), chunk_size):
            bounds = words.letter_offsets[start : start + chunk_size + 1]
            lang_ids = np.repeat(labels[start : start + chunk_size], np.diff(bounds))
            features = _extract_features(
                words.letters[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            letter_scores = (
                sum(
                    self.weights[feature, lang_ids] + self.pooled[feature]
                    for feature in features
                )
                / 2
            )
            shortfalls[start : start + chunk_size] = np.add.reduceat(
                self.typical[lang_ids] - letter_scores, bounds[:-1] - bounds[0]
            )
        return shortfalls

    def word_scores(self, words: LetterRuns) -> np.ndarray:
        """Return log-likelihoods relative to each word's best candidate, indexed by language and word."""
        scores = np.empty((len(self.languages), len(words.scripts)), np.float32)
        is_allowed = (self.candidates | ~self.candidates.any(axis=1, keepdims=True)).T
        chunk_size = max(1, _SCORING_BYTES // (32 * len(self.languages)))
        for start in range(0, len(words.scripts), chunk_size):
            bounds = words.letter_offsets[start : start + chunk_size + 1]
            unigrams, trigrams = _extract_features(
                words.letters[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            letter_scores = self.weights.take(unigrams, axis=0) + self.weights.take(
                trigrams, axis=0
            )
            # Unigrams and trigrams overlap, so give each half weight.
            sums = np.add.reduceat(letter_scores, bounds[:-1] - bounds[0]).T.copy() / 2
            allowed = is_allowed.take(words.scripts[start : start + chunk_size], axis=1)
            sums -= np.where(allowed, sums, -np.inf).max(axis=0)
            scores[:, start : start + chunk_size] = np.where(
                allowed, np.maximum(sums, -MAX_WORD_EVIDENCE), _EXCLUDED_SCORE
            )
        return scores


def _predict_languages(
    docs: DataFrame,
    passthrough_col: Column | str,
    model: LanguageModel,
    switch_penalty: float,
    with_shortfall: bool = False,
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    slice_bytes = _DECODING_BYTES // (len(model.languages) + 4)
    schema = (
        f"{_PREDICTION_SCHEMA}, shortfall double"
        if with_shortfall
        else _PREDICTION_SCHEMA
    )
    prediction = map_texts(
        "text",
        lambda texts: model.predict(texts, switch_penalty, with_shortfall),
        schema,
        slice_bytes,
    )
    return docs.select(passthrough_col, prediction.alias("found"))


def _extract_features(
    letters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed unigram and centred trigram for each letter, padding word boundaries with spaces."""
    prev_letters = np.roll(letters, 1)
    next_letters = np.roll(letters, -1)
    prev_letters[offsets[:-1]], next_letters[offsets[1:] - 1] = ord(" "), ord(" ")
    # Multiply-shift hashing, with three odd constants.
    unigram_hashes = letters * np.uint32(0x9E3779B1)
    trigram_hashes = (
        prev_letters * np.uint32(0x85EBCA77)
        + unigram_hashes
        + next_letters * np.uint32(0xC2B2AE3D)
    )
    return unigram_hashes >> np.uint32(32 - FEATURE_BITS), trigram_hashes >> np.uint32(
        32 - FEATURE_BITS
    )


def _count_features(texts: pa.Array, script_lookup: np.ndarray) -> np.ndarray:
    """Return one array of feature counts followed by letter counts per script."""
    counts = np.zeros(2**FEATURE_BITS + OTHER_SCRIPT + 1, np.int64)
    for row_slice in slice_by_bytes(texts):
        words = LetterRuns.of(texts[row_slice], script_lookup)
        scripts = (
            np.repeat(words.scripts.astype(np.int64), np.diff(words.letter_offsets))
            + 2**FEATURE_BITS
        )
        for features in (
            *_extract_features(words.letters, words.letter_offsets),
            scripts,
        ):
            counts += np.bincount(features, minlength=len(counts))
    return counts
