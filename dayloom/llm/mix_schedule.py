"""Assignment of source blocks to slots in the output shards of a data mix."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit

from dayloom.llm.arrays import splitmix64, spans
from dayloom.llm.frames import total

_SHARDS_PER_TASK = 32
_FEISTEL_ROUNDS = 4


def sample_slots(
    sources_df: DataFrame, words_per_block: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Return shard, slot, source_no, epoch, block and words for rows of source_no, size and quota.

    Each source gets enough slots to meet its word quota; the last may be partial. Slots are
    distributed evenly across tasks. For each shard, a task samples per-source slot counts from a
    multinomial over its remaining slots, so shard composition is random but totals are exact.
    A source's n-th slot is mapped to a block by a permutation keyed by seed, source and epoch, so
    blocks are sampled without replacement within each epoch.
    """
    sources_df = sources_df.filter("quota > 0").selectExpr(
        "*",
        f"(quota div size) * ((size + {words_per_block - 1}) div {words_per_block})"
        f" + (quota % size + {words_per_block - 1}) div {words_per_block} AS slots",
    )
    num_tasks = max(
        1,
        math.ceil(
            total(sources_df, col("slots")) / (blocks_per_shard * _SHARDS_PER_TASK)
        ),
    )
    allocations_df = (
        sources_df.withColumn("parts", least("slots", lit(num_tasks)))
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .selectExpr(
            "*",
            f"(part * {num_tasks} div parts + pmod(xxhash64(source_no), {num_tasks})) % {num_tasks} AS task",
            "slots * part div parts AS first",
            "slots * (part + 1) div parts AS end",
        )
    )

    def sample_task_slots(allocation: pa.Table) -> pa.Table:
        return _sample_shard_slots(
            allocation.sort_by("source_no"), words_per_block, blocks_per_shard, seed
        )

    return allocations_df.groupBy("task").applyInArrow(
        sample_task_slots,
        "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, words bigint",
    )


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index in [0, count) through the pseudorandom permutation selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    values = indices.astype(np.uint64)
    counts = counts.astype(np.uint64)
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (splitmix64(right ^ key, round_index) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)


def _sample_shard_slots(
    allocation: pa.Table, words_per_block: int, blocks_per_shard: int, seed: int
) -> pa.Table:
    task_id = allocation["task"][0].as_py()
    rng = np.random.default_rng([seed, task_id])
    next_slot = allocation["first"].to_numpy().copy()
    end_slot = allocation["end"].to_numpy()
    shards = []
    while (remaining := end_slot - next_slot).any():
        is_last = (
            len(shards) == _SHARDS_PER_TASK - 1 or remaining.sum() <= blocks_per_shard
        )
        counts = (
            remaining
            if is_last
            else _sample_capped_multinomial(remaining, blocks_per_shard, rng)
        )
        rows = np.repeat(np.arange(len(allocation)), counts)
        shard_ids = np.full(len(rows), task_id * _SHARDS_PER_TASK + len(shards))
        shards.append(
            (shard_ids, rng.permutation(len(rows)), rows, spans(next_slot, counts))
        )
        next_slot += counts
    shard, slot, rows, source_slot = map(np.concatenate, zip(*shards))

    source, size, quota = (
        allocation[name].to_numpy()[rows] for name in ("source_no", "size", "quota")
    )
    epoch, block = np.divmod(source_slot, -(-size // words_per_block))
    word_counts = np.minimum(
        np.minimum(size, quota - epoch * size) - block * words_per_block,
        words_per_block,
    )
    # A source's last block may be partial. Keep it last so that all preceding slots are full.
    is_full = block < size // words_per_block
    keys = splitmix64(splitmix64(source, seed) + epoch.astype(np.uint64))
    block[is_full] = permute(
        block[is_full], size[is_full] // words_per_block, keys[is_full]
    )
    columns = [shard, slot, source, epoch, block, word_counts]
    return pa.table(columns, ["shard", "slot", "source_no", "epoch", "block", "words"])


def _sample_capped_multinomial(
    remaining: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample counts proportional to `remaining`, resampling slots beyond a source's capacity."""
    counts = np.zeros_like(remaining)
    while num_unfilled := num_slots - counts.sum():
        capacity = remaining - counts
        counts += np.minimum(
            rng.multinomial(num_unfilled, capacity / capacity.sum()), capacity
        )
    return counts
