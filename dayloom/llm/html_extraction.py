"""Main text extraction from web pages using minimum-cut labelling.

Each text block is scored as a logistic classifier's log-odds that it is content plus a score based
on the page's markup. The sum is the block's source or sink capacity. Smoothness edges connect
adjacent blocks and blocks that share a parent element, so a one-word paragraph inside an article
is kept and a long sentence surrounded by menus is dropped.

The classifier is trained on pages with article markup and matters most on pages without it.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.arrays import slice_batches
from dayloom.llm.frames import hash_bucket, named
from dayloom.llm.html_blocks import Block, extract_text_blocks
from dayloom.llm.logistic import fit_logistic
from dayloom.llm.min_cut import find_min_cut_labels

_SLICE_BYTES = 4 * 2**20
_COST_SCALE = 100
_SATURATION_LENGTH = 200

# All in log-odds: the cap on the classifier's output, the markup scores, and the smoothness
# weights for neighbouring blocks by their distance in the DOM tree.
_MAX_LOG_ODDS = 3.0
_IN_ARTICLE = 4.0
_LINKS_IN_ARTICLE = -2.0
_BESIDE_ARTICLE = -5.0
_IN_CHROME = -12.0
_SIBLINGS, _COUSINS, _STRANGERS = 2.0, 1.0, 0.25

_Batches = Iterator[pa.RecordBatch]


class BlockFeatures(NamedTuple):
    """A block's feature values, each in [0, 1], or the classifier's weight for each feature."""

    always: float
    length: float
    link_share: float
    ends_sentence: float
    is_title: float
    family_share: float


# Initial weights for training, returned unchanged when there are no training examples.
PRIOR_WEIGHTS = BlockFeatures(
    always=-3.5,
    length=1.0,
    link_share=-7.0,
    ends_sentence=0.5,
    is_title=4.0,
    family_share=5.0,
)


def fit_block_classifier(
    pages: DataFrame,
    sample_pages: int = 200,
    id_column: str = "page_id",
    html_column: str = "html",
) -> BlockFeatures:
    """Fit classifier weights on about `sample_pages` pages, sampled by ID hash.

    Labels come from pages with article markup. Markup scores are excluded from the features to
    avoid label leakage.
    """

    def generate_examples(batches: _Batches) -> _Batches:
        for blocks in (
            extract_text_blocks(html.as_py())
            for batch in batches
            for html in batch["html"]
        ):
            labels = _score_markup(blocks) > 0
            if labels.any():
                features = (
                    _extract_features(blocks, np.ones(len(blocks), bool))
                    .round(1)
                    .tolist()
                )
                yield pa.record_batch({"inputs": features, "label": labels})

    is_sampled = hash_bucket(max(1, pages.count()), named(id_column)) < sample_pages
    sample_df = (
        pages.filter(is_sampled).select(named(html_column).alias("html")).dropna()
    )
    training_df = sample_df.mapInArrow(
        generate_examples, "inputs array<double>, label boolean"
    )
    return BlockFeatures(*fit_logistic(training_df, PRIOR_WEIGHTS, pull=10))


def extract_main_text(
    pages: DataFrame,
    weights: BlockFeatures | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return page_id, url, text and n_chars, where text holds one content block per line.

    If `weights` is omitted, the classifier is fitted on `pages`. Null, empty and boilerplate-only
    HTML produce empty text. Pages are parsed in full regardless of length or nesting depth, and
    a block whose two labels tie on cost is dropped. Every row is returned with its ID and URL
    unchanged, including nulls and duplicates. Empty input produces empty output.
    """
    weights = weights or fit_block_classifier(
        pages, id_column=id_column, html_column=html_column
    )

    def extract_partition(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "html", _SLICE_BYTES):
            texts = [
                _extract_page_text(html or "", weights)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html_df = pages.select(*map(named, (id_column, url_column, html_column)))
    html_df = html_df.toDF("page_id", "url", "html")
    text_df = html_df.mapInArrow(
        extract_partition, html_df.drop("html").schema.add("text", "string")
    )
    return text_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_page_text(html: str, weights: BlockFeatures) -> str:
    blocks = extract_text_blocks(html)
    markup_scores = _score_markup(blocks)
    log_odds = (
        np.clip(
            _extract_features(blocks, markup_scores >= 0) @ weights,
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )
        + markup_scores
    )
    node_scores = np.rint(log_odds * _COST_SCALE).astype(int).tolist()
    labels = find_min_cut_labels(node_scores, _iter_smoothness_edges(blocks))
    return "\n".join(
        block.text for block, is_content in zip(blocks, labels) if is_content
    )


def _score_markup(blocks: list[Block]) -> np.ndarray:
    """Score blocks by tag and class names. Among multiple articles, prefer those with a title."""
    wrapper_depth = _count_wrappers(blocks)
    titled_articles = {
        b.article
        for b in blocks
        if b.tag == "h1" and b.article and b.chrome == wrapper_depth
    }
    char_counts = Counter()
    for block in blocks:
        char_counts[block.in_content] += _count_non_link_chars(block) * (
            block.chrome == wrapper_depth
        )
    content_level = max(
        (
            level
            for level in char_counts
            if 20 * char_counts[level] > char_counts.total()
        ),
        default=0,
    )

    def score_block(block: Block, next_block: Block) -> float:
        if block.chrome > wrapper_depth:
            return _IN_CHROME
        if block.in_content < content_level or (
            titled_articles and block.article not in {0, *titled_articles}
        ):
            may_be_title = (
                block.tag == "h1" != next_block.tag
                and next_block.in_content >= content_level
            )
            return 0 if may_be_title else _BESIDE_ARTICLE
        is_mostly_links = (
            2 * _count_non_link_chars(block) < len(block.text) and block.tag != "h1"
        )
        return content_level and (_LINKS_IN_ARTICLE if is_mostly_links else _IN_ARTICLE)

    return np.array(
        [score_block(*pair) for pair in pairwise(blocks + blocks[-1:])], float
    )


def _count_wrappers(blocks: list[Block]) -> int:
    """Count elements that look like boilerplate but wrap the page content, such as a form."""
    if not any(block.in_content or block.tag == "h1" for block in blocks):
        return 0
    min_depth = min(block.chrome for block in blocks)
    outer_blocks = [block for block in blocks if block.chrome == min_depth]
    if any(
        block.in_content or _count_non_link_chars(block) >= _SATURATION_LENGTH / 2
        for block in outer_blocks
    ):
        return min_depth
    return min(
        (b.chrome for b in blocks if b.in_content and b.tag == "h1"), default=min_depth
    )


def _extract_features(blocks: list[Block], candidate_mask: np.ndarray) -> np.ndarray:
    """Return one row of `BlockFeatures` per block.

    Blocks are grouped by parent, except that adjacent paragraphs without siblings are grouped by
    their common grandparent. `family_share` is a group's non-link character count relative to the
    largest group's, and is inherited by nested lists and quotes. The count is doubled for the
    group that follows the title.
    """
    child_counts = Counter(block.parent for block in blocks)
    is_only_paragraph = [
        block.tag == "p" and child_counts[block.parent] == 1 for block in blocks
    ]
    group_ids = [block.parent for block in blocks]
    for i, (left, right) in enumerate(pairwise(blocks)):
        if (
            is_only_paragraph[i]
            and is_only_paragraph[i + 1]
            and left.grandparent == right.grandparent
        ):
            group_ids[i : i + 2] = [left.grandparent] * 2
    title_index = max(
        (i for i, block in enumerate(blocks) if block.tag == "h1"), default=None
    )
    char_counts = Counter()
    for i in np.flatnonzero(candidate_mask):
        char_counts[group_ids[i]] += _count_non_link_chars(blocks[i])
    if title_index is not None and title_index + 1 < len(blocks):
        char_counts[group_ids[title_index + 1]] *= 2
    max_chars = max(char_counts.values(), default=0) or 1
    rows = [
        BlockFeatures(
            always=1,
            length=min(1, len(block.text) / _SATURATION_LENGTH),
            link_share=1 - _count_non_link_chars(block) / len(block.text),
            ends_sentence=block.text[-1] in ".!?。",
            is_title=i == title_index,
            family_share=max(
                char_counts[group_id], char_counts[block.grandparent] * block.is_inset
            )
            / max_chars,
        )
        for i, (block, group_id) in enumerate(zip(blocks, group_ids, strict=True))
    ]
    return np.array(rows, float).reshape(-1, len(BlockFeatures._fields))


def _count_non_link_chars(block: Block) -> int:
    return max(0, len(block.text) - block.link_chars)


def _iter_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges connecting each block to its previous sibling and the previous block."""
    last_child = {}
    for i, block in enumerate(blocks):
        if block.parent in last_child:
            sibling_index = last_child[block.parent]
            same_boilerplate_depth = blocks[sibling_index].chrome == block.chrome
            yield sibling_index, i, int(
                _COST_SCALE * (_SIBLINGS if same_boilerplate_depth else _STRANGERS)
            )
        last_child[block.parent] = i
        if i and (previous := blocks[i - 1]).parent != block.parent:
            common_ancestors = {previous.parent, previous.grandparent} & {
                block.parent,
                block.grandparent,
            }
            weight = (
                _COUSINS
                if common_ancestors and previous.chrome == block.chrome
                else _STRANGERS
            )
            yield i - 1, i, int(_COST_SCALE * weight)
