"""Score text toxicity using the likelihood ratio of toxic and non-toxic language models."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    asinh,
    broadcast,
    col,
    exp,
    expr,
    lit,
    median,
    octet_length,
    shiftright,
    split,
    struct,
    transform,
    xxhash64,
)

from dayloom.llm import kneser_ney
from dayloom.llm.arrays import slice_batches
from dayloom.llm.frames import select_id_and_text, named, exclusive_prefix_sum, total
from dayloom.llm.logistic import fit_logistic
from dayloom.workspace import materialize

# Pseudocount of non-toxic tokens, so a single word can't dominate a short text's score.
_PADDING_TOKENS = 150
# Per-token log-likelihood ratios scale linearly up to about this value, then logarithmically.
_RATIO_SCALE = 0.007
# Number of leading hash bits used to bucket IDs for the prefix sum of text sizes.
_RUN_BITS = 8
_FIELDS = ["log_ordinary", "log_toxic", "n_tokens"]


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic and non-toxic Kneser-Ney models, with logistic calibration of the likelihood ratio."""

    language_models: Broadcast
    usual_ratio: float = 0.0
    slope: float = 0.0
    intercept: float = 0.0

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return doc_id, score, predicted, both log-likelihoods and n_tokens for every row.

        The score is between 0 and 1 and depends only on the full text, so duplicate rows get the
        same score. `predicted` is 1 if the score is at least 0.5. Null and empty texts score as
        typical non-toxic text. Empty input returns an empty DataFrame.
        """
        likelihoods = self._likelihoods(named(text_column)).alias("fit")
        scored = docs.select(named(id_column).alias("doc_id"), likelihoods)
        scored = scored.withColumn("score", self._score(col("fit")))
        predicted = (col("score") >= 0.5).cast("int").alias("predicted")
        return scored.select("doc_id", "score", predicted, "fit.*")

    def keep_ordinary(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Filter to rows with a toxicity score below 0.5, leaving columns unchanged."""
        return docs.filter(self._score(self._likelihoods(named(text_column))) < 0.5)

    def _likelihoods(self, text: Column) -> Column:
        models = self.language_models

        @arrow_udf("log_ordinary double, log_toxic double, n_tokens bigint")
        def compute_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = kneser_ney.Scorer(models.value)
            for texts in batches:
                chunks = slice_batches(
                    [pa.record_batch({"text": texts})], "text", kneser_ney.SLICE_BYTES
                )
                log_probs, token_counts = zip(
                    *(scorer.log_likelihoods(chunk["text"]) for chunk in chunks)
                )
                yield pa.StructArray.from_arrays(
                    [*np.vstack(log_probs).T, np.hstack(token_counts)], _FIELDS
                )

        return compute_likelihoods(text)

    def _excess(self, likelihoods: Column) -> Column:
        """Return the scaled per-token log-likelihood ratio relative to the non-toxic baseline."""
        excess = (
            likelihoods.log_toxic
            - likelihoods.log_ordinary
            - likelihoods.n_tokens * self.usual_ratio
        )
        return asinh(excess / (likelihoods.n_tokens + _PADDING_TOKENS) / _RATIO_SCALE)

    def _score(self, likelihoods: Column) -> Column:
        return 1 / (1 + exp(-self.intercept - self.slope * self._excess(likelihoods)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 1_000_000,
    max_bytes: int = 256 * 2**20,
    discount: float = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the full texts of a bounded sample of labelled documents.

    IDs are sampled in hash order until there are `max_labels` or their texts total `max_bytes`.
    The model grows with the sample and is never pruned, so these limits bound the broadcast size
    of both the model and the labels. Duplicate and near-duplicate texts are counted once.

    Labels other than 0 and 1 are ignored, and an ID with both is treated as toxic. With no toxic
    examples, no text is predicted toxic; with only toxic examples, every text is.
    """
    typed_labels = labels.select(
        named(id_column).cast("bigint"), named(label_column).cast("int")
    )
    texts = select_id_and_text(docs, id_column, text_column)
    sample = _sample_training_docs(
        texts, typed_labels.toDF("doc_id", "label"), max_labels, max_bytes
    )
    labelled = texts.join(broadcast(sample), "doc_id")
    deduped = labelled.filter("is_original").select("label", "text")

    tables = kneser_ney.fit(
        deduped, discount, total(sample.filter("is_original"), col("bytes"))
    )
    model = ToxicityModel(docs.sparkSession.sparkContext.broadcast(tables))
    likelihoods = materialize(
        labelled.select("label", model._likelihoods(col("text")).alias("fit"))
    )
    ratio = expr("try_divide(fit.log_toxic - fit.log_ordinary, fit.n_tokens)")
    baseline_ratio = (
        likelihoods.filter("label = 0").agg(median(F.round(ratio, 4))).first()[0]
    )
    model = replace(model, usual_ratio=baseline_ratio or 0.0)
    features = array(F.round(model._excess(col("fit")), 2), lit(1))
    slope, intercept = fit_logistic(
        likelihoods.withColumn("inputs", features), prior=[0, -1], pull=0.1
    )
    return replace(model, slope=slope, intercept=intercept)


def _sample_training_docs(
    texts: DataFrame, labels: DataFrame, max_labels: int, max_bytes: int
) -> DataFrame:
    """Return doc_id, label, bytes and is_original for each sampled training document.

    Texts with the same label and longest sentence are treated as duplicates, and only one is
    flagged `is_original`. Otherwise, every bigram in a reposted toxic text would look toxic.
    """
    hash_order = [xxhash64("doc_id"), col("doc_id")]
    ids = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    ids = materialize(ids.orderBy(*hash_order).limit(max_labels))
    sentences = split("text", r"[.!?\n]")
    sentence_keys = transform(sentences, lambda s: struct(octet_length(s), xxhash64(s)))
    doc_sizes = materialize(
        texts.join(broadcast(ids), "doc_id")
        .withColumns(
            {
                "bytes": octet_length("text"),
                "longest": xxhash64(array_max(sentence_keys)),
            }
        )
        .groupBy("doc_id", "label")
        .agg(F.sum("bytes").alias("bytes"), F.max("longest").alias("longest"))
        .withColumn("run", shiftright(hash_order[0], 64 - _RUN_BITS))
    )
    bucket_sizes = doc_sizes.groupBy("run").agg(F.sum("bytes").alias("bytes"))
    bucket_offsets = bucket_sizes.select(
        "run", exclusive_prefix_sum("bytes", [], ["run"]).alias("base")
    )
    byte_offset = col("base") + exclusive_prefix_sum("bytes", ["run"], hash_order)
    with_offsets = doc_sizes.join(bucket_offsets, "run").withColumn(
        "before", byte_offset
    )
    sample = with_offsets.filter(col("before") < max_bytes)
    canonical_ids = sample.groupBy("label", "longest").agg(
        F.min("doc_id").alias("first")
    )
    joined = sample.join(
        canonical_ids.select("first"), col("doc_id") == col("first"), "left"
    )
    is_original = col("first").isNotNull().alias("is_original")
    return materialize(joined.select("doc_id", "label", "bytes", is_original))
