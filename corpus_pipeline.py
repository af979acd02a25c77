"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. Every stage
except the last returns the same columns as `documents`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dayloom.llm.exact_dedup import find_exact_copies
from dayloom.llm.jaccard import find_near_copies
from dayloom.llm.mixing import assign_cyclic_weights, mix_sources
from dayloom.llm.packing import pack_sequences, explode_pieces
from dayloom.llm.queries import (
    SOURCE_WEIGHTS,
    VOCABULARY,
    read_corpus_table,
    is_held_out,
)
from dayloom.llm.tokenizing import get_vocabulary_path
from dayloom.llm.toxicity import fit_toxicity
from dayloom.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled ones; keep empty texts."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return fit_toxicity(docs, labels).keep_ordinary(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, treating null as empty."""
    return _filter_and_deduplicate(docs, find_exact_copies(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked by the Jaccard similarity of their five-word shingles (threshold 0.8).
    Texts without words never match and are kept.
    """
    components = find_near_copies(docs, width=5, threshold=0.8)
    return _filter_and_deduplicate(docs, components.filter("doc_id = component_id"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, dropping texts without words.

    A document keeps its id when repeated, and when the selected blocks cover only part of it.
    """
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    ).documents()
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's token ids and position."""
    return explode_pieces(
        pack_sequences(docs, get_vocabulary_path(VOCABULARY), end_id=2, capacity=1024)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_by_source),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet for the next stage to read.

    An empty input table produces an empty result.
    """
    workspace = Workspace(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(workspace.path(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs


def _filter_and_deduplicate(docs: DataFrame, retained_ids: DataFrame) -> DataFrame:
    """Filter documents to `retained_ids` and deduplicate on (doc_id, text)."""
    return docs.join(retained_ids, "doc_id", "semi").dropDuplicates(["doc_id", "text"])
