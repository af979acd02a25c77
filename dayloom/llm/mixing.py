"""Mix sources to target weights, in fixed-length blocks of words.

The documents of each source are concatenated and split into blocks. Each slot of an output shard
samples a block (see `mix_schedule`) and is joined to it by block index. Only document sizes are
shuffled until the text is requested.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from dayloom.llm.frames import (
    compute_num_groups,
    hash_bucket,
    select_id_and_text,
    named,
    exclusive_prefix_sum,
)
from dayloom.llm.mix_schedule import sample_slots
from dayloom.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from dayloom.operators.reuse import with_columns_computed_once
from dayloom.workspace import materialize

_DOCS_PER_RUN = 500_000
# A non-empty row is uniquely identified by its word offset within its source.
_ROW_COLUMNS = ["source_no", "position", "doc_id", "text_hash", "size"]


@dataclass(frozen=True)
class MixResult:
    """The result of `mix_sources`, available as spans, word counts or documents."""

    _docs: DataFrame
    _placed: DataFrame
    _sources: DataFrame
    _spans: DataFrame
    _columns: list[str]
    _text_column: str

    def spans(self) -> DataFrame:
        """Return each slot's spans: `length` words of doc_id from word `start`, at `offset`."""
        return self._spans.select(
            "shard", "slot", "offset", "doc_id", "epoch", "start", "length"
        )

    def amounts(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (repeats counted) and source per row."""
        sampled_counts = self._spans.groupBy(*_ROW_COLUMNS).agg(
            F.sum("length").alias("taken")
        )
        df = self._placed.join(self._sources, "source_no").join(
            sampled_counts, _ROW_COLUMNS, "left"
        )
        df = df.fillna({"taken": 0})
        return df.select("doc_id", "size", "source_size", "target", "taken", "source")

    def documents(self) -> DataFrame:
        """Return the input rows, repeated as many times as they were sampled.

        A fully sampled document is unchanged. A partially sampled one produces a row per
        contiguous range of sampled words, with only those words as its text.
        """
        skipped_words = col("start") - exclusive_prefix_sum(
            "length", [*_ROW_COLUMNS, "epoch"], ["start"]
        )
        segments = (
            self._spans.withColumn("skipped", skipped_words)
            .groupBy(*_ROW_COLUMNS, "epoch", "skipped")
            .agg(
                struct(F.min("start").alias("start"), F.sum("length").alias("n")).alias(
                    "part"
                )
            )
            .groupBy(*_ROW_COLUMNS)
            .agg(collect_list("part").alias("parts"), F.min("part.n").alias("shortest"))
        )
        aliases = _make_column_aliases(self._columns)
        join_keys = ["doc_id", "text_hash"]
        text = col(aliases[self._text_column])
        words = regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
        df = with_columns_computed_once(
            self._docs.dropDuplicates(join_keys).join(segments, join_keys),
            words=when(col("shortest") < col("size"), words),
        )

        def extract_text(segment: Column) -> Column:
            segment_text = concat_ws("", F.slice("words", segment.start + 1, segment.n))
            return when(segment.n == col("size"), text).otherwise(segment_text)

        df = df.withColumn(
            aliases[self._text_column], explode(transform("parts", extract_text))
        )
        return df.select(*aliases.values()).toDF(*aliases)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights to sources by cycling through `pattern`, in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in pattern])[source_index % len(pattern)]
    return (
        docs.select(named(source_column).alias("source"))
        .distinct()
        .withColumn("weight", weight)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    shard_blocks: int = 8192,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixResult:
    """Allocate `share` of the total word count across sources, given (source, weight) rows.

    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by
    weight. Targets are met to the nearest word. The result depends only on the rows and `seed`,
    not on partitioning. Only a table with one row per source is processed in a single task.

    Null is treated as a regular source, and sources without a positive weight are not sampled.
    Null, empty and blank texts have size 0 and are never sampled; long texts span multiple blocks.
    Duplicate rows count as separate documents, and rows with a null id are dropped. Empty input
    produces an empty mix.
    """
    aliased_columns = {
        alias: named(name).alias(alias)
        for name, alias in _make_column_aliases(docs.columns).items()
    }
    source = named(source_column).alias("source")
    df = select_id_and_text(
        docs, id_column, text_column, source, *aliased_columns.values()
    )
    df = df.withColumn("text_hash", xxhash64("text", "source"))
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = materialize(df.select("doc_id", "source", "text_hash", word_count))
    sources = materialize(_compute_targets(doc_sizes, weights, share, max_epochs))
    doc_positions = materialize(_assign_positions(doc_sizes, sources, seed))

    quota = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "bigint"
    )
    quotas = sources.select("source_no", "source_size", quota).toDF(
        "source_no", "size", "quota"
    )
    slots = sample_slots(quotas, block_words, shard_blocks, seed)
    spans = _fill_slots(slots, doc_positions, block_words)
    keyed_docs = df.select("doc_id", "text_hash", *aliased_columns)
    return MixResult(
        keyed_docs, doc_positions, sources, spans, docs.columns, text_column
    )


def _make_column_aliases(columns: list[str]) -> dict[str, str]:
    """Map input columns to positional aliases to avoid collisions with internal columns."""
    return {name: f"column_{index}" for index, name in enumerate(columns)}


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's capped target word count by water-filling.

    Sources reach their caps in order of cap / weight. If the first k are capped, the others share
    the remaining words. The final level (words per unit of weight) is the maximum over all k.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double"))
    )
    sources = source_sizes.join(
        weights.toDF("name", "weight"), expr("source <=> name"), "left"
    )
    sources = sources.withColumn("cap", col("source_size") * float(max_epochs))
    sort_keys = [(col("cap") / col("weight")).asc_nulls_last(), col("source")]
    remaining_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    global_window = Window.partitionBy()
    remaining_words = F.sum("source_size").over(
        global_window
    ) * share - exclusive_prefix_sum("cap", [], sort_keys)
    sources = sources.withColumn(
        "level", remaining_words / F.sum("weight").over(remaining_window)
    )
    target = coalesce(F.max("level").over(global_window) * col("weight"), lit(0.0))
    return sources.select(
        row_number().over(Window.orderBy("source")).cast("bigint").alias("source_no"),
        "source",
        "source_size",
        least(target, "cap").alias("target"),
    )


def _assign_positions(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Assign word offsets in random order per source, using prefix sums over bounded buckets."""
    source_numbers = sources.select("source_no", col("source").alias("name"))
    df = doc_sizes.join(source_numbers, expr("source <=> name"))
    df = df.withColumn("lot", xxhash64("doc_id", "text_hash", lit(seed)))
    num_buckets = compute_num_groups(df, doc_sizes.count(), _DOCS_PER_RUN)
    df = df.withColumn("run", hash_bucket(num_buckets, "lot"))
    bucket_keys = ["source_no", "run"]
    bucket_sizes = df.groupBy(bucket_keys).agg(F.sum("size").alias("words"))
    bucket_offsets = bucket_sizes.select(
        *bucket_keys,
        exclusive_prefix_sum("words", ["source_no"], ["run"]).alias("base"),
    )
    position = col("base") + exclusive_prefix_sum(
        "size", bucket_keys, ["lot", "doc_id"]
    )
    return (
        df.join(bucket_offsets, bucket_keys)
        .withColumn("position", position)
        .select(*_ROW_COLUMNS)
    )


def _fill_slots(
    slots: DataFrame, doc_positions: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot to the documents overlapping its block, clipped to the sampled word range."""
    first_block = expr(f"position div {block_words}")
    last_block = expr(f"(position + size - 1) div {block_words}")
    doc_blocks = doc_positions.filter("size > 0").withColumn(
        "block", explode(sequence(first_block, last_block))
    )
    block_start = col("block") * block_words
    span_start = greatest(block_start, "position")
    span_end = least(block_start + col("words"), col("position") + col("size"))
    return (
        doc_blocks.join(slots, ["source_no", "block"])
        .filter(span_end > span_start)
        .withColumn("offset", span_start - block_start)
        .withColumns(
            {"start": span_start - col("position"), "length": span_end - span_start}
        )
    )
