"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on word labels, taken from annotated spans when available and otherwise inferred
from document-level labels. Forward-backward then computes each word's marginal probability of
being toxic. High-probability words form the reported spans, and the probabilities are aggregated
into document features that a small logistic regression model converts to a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.llm.arrays import run_offsets, to_struct_lists
from tickboard.llm.crf import ChainModel, fit_chain, minimise
from tickboard.llm.frames import (
    make_batch_udf,
    doc_id,
    broadcast_to_workers,
    sanitize_text,
)
from tickboard.llm.word_features import FEATURE_BITS, WordFeatures, split_words

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CHUNK_BYTES = 256 * 1024
_MIN_DOCUMENTS_PER_LABEL = 4

# Cue selection thresholds: the minimum lift in toxic over clean documents, and the minimum
# log-likelihood ratio (in nats).
_CUE_LIFT = 15
_MIN_CUE_LLR = 9.0
_MAX_CUES = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic weights that convert its marginals to a document score."""

    tagger: ChainModel
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the ``score``, ``toxic_words`` count and ``spans`` for each text."""
        words = split_words(texts.to_pylist())
        probs = self.tagger.marginals(words.features, words.follows).inside
        toxic_words, doc_features = _compute_document_features(words, probs, len(texts))
        toxic_idx = np.flatnonzero(probs > 0.5)
        runs = run_offsets(words.row[toxic_idx], toxic_idx - np.arange(len(toxic_idx)))
        first = toxic_idx[runs[:-1]]
        last = toxic_idx[runs[1:] - 1]
        spans = to_struct_lists(
            words.row[first], len(texts), start=words.start[first], end=words.end[last]
        )
        columns = [_sigmoid(doc_features @ self.calibration), toxic_words, spans]
        return pa.StructArray.from_arrays(columns, ["score", "toxic_words", "spans"])


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 4 * 1024 * 1024,
) -> ToxicityModel:
    """Fit a model on a bounded, deterministic sample of the labelled documents.

    Texts are sampled whole, up to ``max_documents`` and ``max_bytes``, with half of each limit per
    class. ``labels`` has ``doc_id``, ``toxic`` (0 or 1) and optionally ``spans``, a list of
    ``(start, end)`` code point offsets. Toxic documents without spans get their word labels from
    :func:`infer_toxic_words`.

    Null labels, null ids and ids with no matching document are ignored. Rows are deduplicated, and
    a document is toxic if any of its labels is. With no toxic examples, all scores are low.
    """
    sample = _sample_training_documents(
        documents, labels, max_documents // 2, max_bytes // 2
    )
    is_toxic = sample["toxic"].to_numpy()
    spans = sample["spans"].to_pylist()
    words = split_words(sample["text"].to_pylist())
    word_labels = infer_toxic_words(words, is_toxic)
    for row, doc_spans in enumerate(spans):
        if doc_spans:
            doc_slice = slice(*np.searchsorted(words.row, [row, row + 1]))
            start, end = words.start[doc_slice], words.end[doc_slice]
            overlaps = [
                (start < span["end"]) & (end > span["start"]) for span in doc_spans
            ]
            word_labels[doc_slice] = np.any(overlaps, axis=0)

    _, unique_idx, vocab_ids = np.unique(
        words.identity, return_index=True, return_inverse=True
    )
    features = words.features[:, unique_idx]
    tagger = fit_chain(features, vocab_ids, words.follows, word_labels, 2**FEATURE_BITS)
    probs = tagger.marginals(words.features, words.follows).inside
    return ToxicityModel(
        tagger,
        _fit_calibration(
            _compute_document_features(words, probs, len(sample))[1], is_toxic
        ),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``toxic_words`` and ``spans`` for each document.

    A span is a run of words that each have a toxic probability above 0.5, given as end-exclusive
    ``(start, end)`` code point offsets. Scoring uses only the text and requires no shuffle.

    Each input row produces one output row, so duplicate rows, duplicate ids and null ids are
    preserved, and identical texts get the same score. Null or empty texts get the intercept-only
    score, and long texts are not truncated. Other columns are ignored, and empty input gives an
    empty result.
    """
    broadcast_model = broadcast_to_workers(documents.sparkSession, model)
    result_type = f"struct<score: double, toxic_words: double, spans: {_SPANS_TYPE}>"
    score_udf = make_batch_udf(
        lambda texts: broadcast_model.value.judge(texts), result_type, _CHUNK_BYTES
    )
    scored = documents.select(doc_id(), score_udf(sanitize_text()).alias("verdict"))
    # Round off floating-point noise, which depends on the other texts in the batch.
    rounded = [
        F.round(f"verdict.{name}", 9).alias(name) for name in ("score", "toxic_words")
    ]
    return scored.select("doc_id", *rounded, "verdict.spans")


def infer_toxic_words(words: WordFeatures, is_toxic: np.ndarray) -> np.ndarray:
    """Flag the words in toxic documents that match a *cue*, a predictive prefix or word.

    Cues are selected greedily, and each halves the weight of the documents that contain it. This
    lets rare toxic terms be detected in the remaining documents, and prevents the harmless words
    of a heavily duplicated document from all becoming cues.
    """
    pairs = np.sort(words.features.astype(np.int64) << 32 | words.row, axis=None)
    pairs = pairs[run_offsets(pairs)[:-1]]
    feature = (pairs >> 32).astype(np.int32)
    row = pairs.astype(np.int32)
    n_toxic = np.bincount(feature[is_toxic[row]], minlength=2**FEATURE_BITS)
    n_clean = np.bincount(feature[~is_toxic[row]], minlength=2**FEATURE_BITS)
    has_high_lift = n_toxic * (~is_toxic).sum() > _CUE_LIFT * n_clean * is_toxic.sum()
    is_candidate = (has_high_lift & (n_toxic > 1))[feature] & is_toxic[row]
    (candidates, candidate_idx), row = (
        np.unique(feature[is_candidate], return_inverse=True),
        row[is_candidate],
    )

    lengths = np.bincount(words.row, minlength=len(is_toxic))

    def compute_llr(toxic_counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        base_rate = (weights @ lengths + 1) / (
            weights @ lengths + lengths[~is_toxic].sum() + 2
        )
        return _log_likelihood_ratio(toxic_counts, n_clean[candidates], base_rate)

    weights = is_toxic.astype(float)
    is_cue = np.zeros(2**FEATURE_BITS, bool)
    is_significant = compute_llr(n_toxic[candidates], weights) > _MIN_CUE_LLR
    for _ in range(min(_MAX_CUES, len(candidates))):
        weighted_counts = np.bincount(candidate_idx, weights[row])
        gain = compute_llr(weighted_counts, weights)
        is_eligible = (is_significant & (weighted_counts > 0.5)) | (gain > _MIN_CUE_LLR)
        best = np.argmax(gain := gain * (is_eligible & ~is_cue[candidates]))
        if gain[best] <= 0:
            break
        is_cue[candidates[best]] = True
        weights[row[candidate_idx == best]] /= 2
    return is_cue[words.features].any(axis=0) & is_toxic[words.row]


def _log_likelihood_ratio(
    successes: np.ndarray, failures: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio for the observed rate exceeding ``base_rate``."""
    rate = np.clip(successes / (successes + failures + 1e-9), base_rate, 1 - 1e-9)
    return successes * np.log(rate / base_rate) + failures * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _sample_training_documents(
    documents: DataFrame,
    labels: DataFrame,
    documents_per_label: int,
    bytes_per_label: int,
) -> pa.Table:
    """Collect a stratified sample, selecting ids first so that only sampled texts are shuffled."""
    spans = (F.col("spans") if "spans" in labels.columns else F.lit(None)).cast(
        _SPANS_TYPE
    )
    doc_labels = (
        labels.select(doc_id(), F.col("toxic").cast("boolean"), spans.alias("spans"))
        .join(documents.select(doc_id()), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.bool_or("toxic").alias("toxic"), F.max("spans").alias("spans"))
    )
    toxic, clean = (
        doc_labels.filter(condition)
        .orderBy(F.xxhash64("doc_id"))
        .limit(documents_per_label)
        for condition in ("toxic", "NOT toxic")
    )
    sampled_docs = documents.select(doc_id(), sanitize_text()).join(
        F.broadcast(toxic.union(clean)), "doc_id"
    )
    text_bytes = F.octet_length("text") + 1
    sort_key = F.xxhash64("text", "toxic", "spans")
    eligible_docs = sampled_docs.drop("doc_id").filter(
        text_bytes <= bytes_per_label // _MIN_DOCUMENTS_PER_LABEL
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(sort_key)
    )
    sample = eligible_docs.distinct().withColumns(
        {"used": cumulative_bytes, "draw": sort_key}
    )
    return sample.filter(F.col("used") <= bytes_per_label).toArrow().sort_by("draw")


def _compute_document_features(
    words: WordFeatures, probs: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's toxic word count and features (intercept, log count, log percentage).

    Probabilities are squared so that small values do not accumulate over a very long, clean text.
    """
    count = np.bincount(words.row, probs**2, n_texts).astype(float)
    percent = 100 * count / (np.bincount(words.row, minlength=n_texts) + 1)
    return count, np.column_stack(
        [np.ones(n_texts), np.log1p(count), np.log1p(percent)]
    )


def _fit_calibration(doc_features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    # Add one empty, clean pseudo-observation as a prior for when there is no other data.
    doc_features, is_toxic = np.vstack([doc_features, [1, 0, 0]]), np.append(
        is_toxic, False
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ weights
        loss = np.logaddexp(0, logits).sum() - logits[is_toxic].sum()
        return loss, (_sigmoid(logits) - is_toxic) @ doc_features

    # Regularize the percentage most, so that padding with harmless words does not evade detection.
    return minimise(
        loss_and_gradient,
        np.zeros(3),
        penalties=np.array([0.05, 1.0, 2.0]),
        max_steps=100,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
