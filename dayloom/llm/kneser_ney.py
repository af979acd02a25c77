"""Two class-conditional Kneser-Ney bigram models with shared backoff counts.

Probabilities back off from class-specific bigram counts to shared bigram counts, then to
class-specific continuation counts (the number of distinct preceding words), shared continuation
counts and the uniform distribution. After absolute discounting, an n-gram's count stays
class-specific only to the extent that it is associated with class 1; the rest is shared. A rare
n-gram is thus equally likely in both classes, not evidence for the one it happened to occur in.

Longer words produce two tokens: the stem, then the full word. Inflected forms of an insult that
are individually too rare to learn thus share their stem's counts. *Token* refers to either kind.

Each count key packs two 32-bit word codes. `_ANY` in the second position denotes a context total,
in the first a word's continuation count, and in both the total of all continuations.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    row_sums,
    runs,
    splitmix64,
    slice_batches,
    to_binary,
)
from dayloom.llm.frames import compute_num_groups
from dayloom.llm.words import hash_words

SLICE_BYTES = 2 * 2**20

_ANY, _START, _CODES = 0, 1, 2**32
_STEM_LENGTH = 4
# The factor by which a benign word's rate may differ between classes, and the log-likelihood ratio
# at which a larger difference gets a weight of 0.5.
_EXPECTED_TOPIC_DRIFT = 1.5
_EVIDENCE_THRESHOLD = 7.0
_PARTITION_BYTES = 4 * 2**20
_MERGE_BYTES = 8 * 2**20
_CONTEXT_BATCH_SIZE = 4096
_COUNT_BLOCK_SCHEMA = "part bigint, keys binary, counts binary"
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—、。"
_ASCII_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)

_Batches = Iterator[pa.RecordBatch]
# Sorted keys and their per-class values: counts, or a model's log-probabilities and backoffs.
Table = tuple[np.ndarray, np.ndarray]


def fit(training_df: DataFrame, discount: float, text_bytes: int) -> Table:
    """Fit both models on rows of `label` (0 or 1) and `text`, totalling about `text_bytes` bytes.

    Each bigram is counted once per text. Counts at or below the discount have no effect and all
    others are kept, so n tokens yield at most 3 * n / discount + 1 keys (far fewer for real text).
    """
    num_partitions = compute_num_groups(training_df, text_bytes, _PARTITION_BYTES)

    def add_word_counts(blocks: _Batches) -> _Batches:
        yield _partition_counts(
            *_with_word_counts(*_merge_count_blocks(blocks), discount), num_partitions
        )

    def prune_counts(blocks: _Batches) -> _Batches:
        keys, counts = _merge_count_blocks(blocks)
        is_frequent = np.rint(counts.sum(axis=1)) > discount
        yield pa.record_batch(
            [keys[is_frequent].view(np.int64), *counts[is_frequent].T],
            ["key", "n0", "n1"],
        )

    counts_df = (
        training_df.mapInArrow(
            partial(_count_bigrams, parts=num_partitions), _COUNT_BLOCK_SCHEMA
        )
        .groupBy("part")
        .applyInArrow(add_word_counts, _COUNT_BLOCK_SCHEMA)
        .groupBy("part")
        .applyInArrow(prune_counts, "key bigint, n0 double, n1 double")
    )
    return estimate_models(*_sort_by_key(counts_df.toArrow()), discount)


def estimate_models(keys: np.ndarray, counts: np.ndarray, discount: float) -> Table:
    """Convert counts to log-probabilities and backoff weights for both classes.

    Continuation probabilities are estimated first and back off to the uniform distribution.
    Bigrams back off to them and are processed in batches of contexts to limit memory overhead.
    """
    log_probs = np.empty((len(keys), 2), np.float32)
    num_unigrams = np.count_nonzero(keys < _CODES)
    unigram_probs = _interpolate_probabilities(
        keys[:num_unigrams], counts[:num_unigrams], discount, 1 / _CODES
    )
    log_probs[:num_unigrams] = np.log(unigram_probs)
    unigram_index = pd.Index(keys[:num_unigrams])
    oov_probs = np.prod(unigram_probs[:1], axis=0) / _CODES
    unigram_probs = np.vstack([unigram_probs, oov_probs])
    batch_starts = (
        num_unigrams
        + np.flatnonzero(keys[num_unigrams:] % _CODES == _ANY)[::_CONTEXT_BATCH_SIZE]
    )
    for batch in (slice(*bounds) for bounds in pairwise([*batch_starts, len(keys)])):
        lower_order_probs = unigram_probs[
            unigram_index.get_indexer(keys[batch] % _CODES)
        ]
        log_probs[batch] = np.log(
            _interpolate_probabilities(
                keys[batch], counts[batch], discount, lower_order_probs
            )
        )
    return keys, log_probs


class Scorer:
    """Scores texts using the models returned by `fit`."""

    def __init__(self, models: Table):
        keys, log_probs = models
        self._index = pd.Index(keys)
        self._values = np.vstack([log_probs, np.zeros((1, 2), np.float32)])
        self._unseen = self._values[0] - np.float32(np.log(_CODES))

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total log-likelihood under both classes, and its token count."""
        keys, offsets = _extract_bigram_keys(texts)
        rows = self._index.get_indexer(keys)
        log_probs = self._values.take(rows, axis=0)
        is_unseen = rows < 0
        word_codes = keys[is_unseen] % _CODES
        context_rows = self._index.get_indexer(keys[is_unseen] - word_codes)
        word_rows = self._index.get_indexer(word_codes)
        unigram_log_probs = np.where(
            word_rows[:, None] < 0, self._unseen, self._values.take(word_rows, axis=0)
        )
        log_probs[is_unseen] = (
            self._values.take(context_rows, axis=0) + unigram_log_probs
        )
        return row_sums(log_probs, offsets, float), np.diff(offsets)


def _sort_by_key(counts: pa.Table) -> Table:
    keys = counts["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.column_stack(
        [counts[name].to_numpy()[order] for name in ("n0", "n1")]
    )


def _interpolate_probabilities(
    keys: np.ndarray,
    counts: np.ndarray,
    discount: float,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Return interpolated probabilities and backoff weights. Each context must be complete."""
    is_total, (_, offsets) = keys % _CODES == _ANY, runs(keys // _CODES)
    totals = counts[is_total]
    context_indices = offsets_to_row_indices(offsets)
    discounted = (
        counts * (1 - discount / counts.sum(axis=1, keepdims=True)) * ~is_total[:, None]
    )
    class_counts = (
        discounted * _class_difference_weight(counts, totals[context_indices])[:, None]
    )
    shared_counts = (discounted - class_counts).sum(axis=1, keepdims=True)

    # Per context: each class's probability mass that goes to the shared pool, then the lower order.
    leftover_mass = totals - row_sums(class_counts, offsets, float)
    pooled_mass = leftover_mass.sum(axis=1, keepdims=True)
    pool_weight = np.divide(
        leftover_mass, totals, out=np.ones_like(leftover_mass), where=totals > 0
    )
    backoff = pool_weight * (1 - row_sums(shared_counts, offsets, float) / pooled_mass)
    probs = class_counts / np.where(totals > 0, totals, 1)[context_indices]
    probs += (
        shared_counts * (pool_weight / pooled_mass)[context_indices]
        + backoff[context_indices] * lower_order_probs
    )
    probs[is_total] = backoff
    return probs


def _class_difference_weight(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Weight each n-gram by the likelihood ratio that its class 1 rate exceeds topic drift.

    The test is one-sided, so no amount of benign text can offset an insult.
    """
    epsilon = 1e-9
    baseline_odds, observed_odds = (
        (x[:, 1] + epsilon) / (x[:, 0] + epsilon) for x in (totals, counts)
    )
    null_odds = np.minimum(observed_odds, baseline_odds * _EXPECTED_TOPIC_DRIFT)
    log_likelihood_ratio = counts[:, 1] * np.log(observed_odds / null_odds)
    log_likelihood_ratio += counts.sum(axis=1) * np.log(
        (1 + null_odds) / (1 + observed_odds)
    )
    return 1 / (1 + np.exp(_EVIDENCE_THRESHOLD - log_likelihood_ratio))


def _extract_bigram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bigram key and the per-text offsets, ignoring case and punctuation."""
    data, offsets = from_binary(texts, np.uint8)
    normalized = to_binary(_ASCII_PUNCTUATION_TO_SPACE.take(data), offsets).view(
        pa.string()
    )
    hashes, offsets = hash_words(normalized, _stem_words, _mask_short_words)
    word_codes = np.maximum(hashes % _CODES, _START + 1)
    context_codes = np.append(np.uint64(_START), word_codes)
    context_codes[offsets] = _START
    return context_codes[:-1] * _CODES + word_codes, offsets


def _stem_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(
        pc.utf8_slice_codeunits(
            pc.utf8_trim(words, _UNICODE_PUNCTUATION), 0, _STEM_LENGTH
        )
    )


def _mask_short_words(words: pa.Array) -> pa.Array:
    normalized = pc.utf8_lower(pc.utf8_trim(words, _UNICODE_PUNCTUATION))
    return pc.if_else(
        pc.greater(pc.utf8_length(normalized), _STEM_LENGTH), normalized, ""
    )


def _count_bigrams(batches: _Batches, parts: int) -> _Batches:
    for batch in slice_batches(batches, "text", SLICE_BYTES):
        keys, offsets = _extract_bigram_keys(batch["text"])
        row_indices = offsets_to_row_indices(offsets)
        is_first = ~pd.Index(keys ^ splitmix64(row_indices)).duplicated()
        one_hot_labels = np.eye(2).take(
            batch["label"].to_numpy()[row_indices[is_first]], axis=0
        )
        yield _partition_counts(*_sum_by_key(keys[is_first], one_hot_labels), parts)


def _with_word_counts(keys: np.ndarray, counts: np.ndarray, discount: float) -> Table:
    """Return the frequent bigrams plus partial context and continuation counts from all bigrams.

    The input bigram counts must be fully aggregated. Each bigram contributes one continuation,
    split between the classes in proportion to its occurrences.
    """
    word_codes = keys % _CODES
    totals = counts.sum(axis=1)
    continuations = counts / totals[:, None]
    is_frequent = totals > discount
    tables = [
        (keys[is_frequent], counts[is_frequent]),
        _sum_by_key(keys - word_codes, counts),
        _sum_by_key(word_codes, continuations),
        _sum_by_key(np.full_like(keys, _ANY), continuations),
    ]
    return tuple(map(np.concatenate, zip(*tables)))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> Table:
    order = np.argsort(keys)
    unique_keys, offsets = runs(keys[order])
    return unique_keys, row_sums(counts.take(order, axis=0), offsets, float)


def _partition_counts(
    keys: np.ndarray, counts: np.ndarray, parts: int
) -> pa.RecordBatch:
    """Hash-partition counts by key and pack them into one row per non-empty partition."""
    partition_ids = (splitmix64(keys) % parts).astype(np.min_scalar_type(parts))
    order = np.argsort(partition_ids, kind="stable")
    unique_ids, offsets = runs(partition_ids[order])
    packed = [
        to_binary(values.take(order, axis=0), offsets) for values in (keys, counts)
    ]
    return pa.record_batch(
        [unique_ids.astype(np.int64), *packed], ["part", "keys", "counts"]
    )


def _merge_count_blocks(blocks: Iterable[pa.RecordBatch]) -> Table:
    keys = np.zeros(0, np.uint64)
    counts = np.zeros((0, 2))
    for batch in slice_batches(blocks, "counts", _MERGE_BYTES):
        keys = np.append(keys, from_binary(batch["keys"], np.uint64)[0])
        counts = np.vstack(
            [counts, from_binary(batch["counts"], float)[0].reshape(-1, 2)]
        )
        keys, counts = _sum_by_key(keys, counts)
    return keys, counts
