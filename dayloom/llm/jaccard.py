"""An exact Jaccard join on word shingles, by prefix filtering under several global orders.

Similar documents share a prefix shingle under every order, while a chance meeting under one order
rarely recurs under the next. Candidates come from an inverted index of the rarest-first prefixes,
must pass the filters of all other orders, and only then have their sets compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    count,
    expr,
    least,
    posexplode,
    size,
)

from dayloom.llm.components import with_component
from dayloom.llm.crowds import CandidateGroups
from dayloom.llm.frames import select_id_and_text
from dayloom.llm.shingles import prefix_columns, build_shingle_sets
from dayloom.workspace import materialize


class JaccardJoin:
    """The links among documents, to be read as `components` or as `pairs` with `representatives`.

    A document's set is its distinct shingles of `width` words, with A-Z lower-cased, compared as
    64-bit hashes. Two link if their similarity is `threshold` or more, in exact fractions. Equal
    sets are joined as one. Candidates are listed only for prefix shingles of up to `crowd_size`
    sets; commoner ones are handled in blocks of `block_docs`. Neither these two nor `orders`
    changes the result.

    A text of fewer words than `width` is one shingle. Null, empty and blank texts have none and
    link with nothing, and texts of any length count whole. Every row is returned; rows that share
    an id share a component, and rows without an id are left out. No rows give no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
        crowd_size: int = 16,
        block_docs: int = 1000,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if not (0 < threshold <= 1 and width > 0 and orders > 0):
            raise ValueError(
                "threshold must lie in (0, 1], and width and orders must be positive"
            )
        self._ratio = Fraction(threshold).limit_denominator(10**6)
        self._prefixes = prefix_columns(orders)
        texts = select_id_and_text(docs, id_column, text_column)
        self._sets = materialize(build_shingle_sets(texts, width, self._ratio, orders))
        self._linkable = self._sets.filter(col("set_key").isNotNull())
        self._firsts = materialize(self._linkable.groupBy("set_key").agg(_min_doc_id()))

        postings = self._inverted_index()
        is_crowded = col("holders") > crowd_size
        self._postings = postings.filter(~is_crowded)
        ties = postings.filter(is_crowded).select("doc_id", "first").distinct()
        self._crowds = CandidateGroups(
            self._linkable, ties, self._prefixes, self._ratio, block_docs
        )

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id, the smallest id that links lead to."""
        copies = self._linkable.join(self._firsts, "set_key").select("doc_id", "first")
        links = copies.union(self._verified().select("a", "b")).union(
            self._crowds.spanning_links()
        )
        sizes = self._sets.select("doc_id", col("size").alias("n_shingles"))
        return with_component(sizes, "doc_id", links, "component_id")

    def representatives(self) -> DataFrame:
        """Return doc_id and representative, the smallest id with the same non-empty set."""
        rows = self._sets.join(self._firsts, "set_key", "left")
        return rows.select(
            "doc_id", coalesce("first", "doc_id").alias("representative")
        )

    def pairs(self) -> DataFrame:
        """Return a, b and similarity for every link between representatives, with a < b.

        Unlike `components`, this grows with the square of a group of different near copies.
        """
        return self._verified().union(self._crowds.all_links()).distinct()

    def _inverted_index(self) -> DataFrame:
        """Return the representatives' first prefixes, where several hold the same shingle.

        `rest` counts the shingles from this one on, which bounds an overlap that begins with it.
        """
        prefix, (parts, whole) = self._prefixes[0], self._ratio.as_integer_ratio()
        firsts = self._firsts.withColumnRenamed("first", "doc_id")
        shared = expr(f"(size * {parts} - 1) div {whole} + size({prefix}) AS shared")
        postings = materialize(
            self._linkable.join(firsts, ["doc_id", "set_key"], "semi")
            .select("doc_id", "size", shared, posexplode(prefix))
            .selectExpr("doc_id", "size", "shared - pos AS rest", "col AS shingle")
        )
        lists = postings.groupBy("shingle").agg(
            count("*").alias("holders"), _min_doc_id()
        )
        # Standing alone, this join can be split where very many prefixes hold one shingle.
        return materialize(
            postings.join(materialize(lists.filter("holders > 1")), "shingle")
        )

    def _verified(self) -> DataFrame:
        """Pass the index's candidates through the further prefix filters, then the threshold."""
        entries = self._postings.select("shingle", "doc_id", "size", "rest")
        left, right = (
            entries.toDF("shingle", s, f"size_{s}", f"rest_{s}") for s in "ab"
        )
        met = left.join(right, "shingle").filter("a < b")
        pairs = (
            met.filter(self._suffices(least("rest_a", "rest_b")))
            .select("a", "b")
            .distinct()
        )

        pairs = self._with_both(pairs, *self._prefixes[1:])
        for name in self._prefixes[1:]:
            pairs = pairs.filter(arrays_overlap(f"{name}_a", f"{name}_b"))

        common = size(array_intersect("shared_a", "shared_b")).cast("bigint")
        similarity = (common / (col("size_a") + col("size_b") - common)).alias(
            "similarity"
        )
        compared = self._with_both(pairs, "size", "shared")
        return compared.filter(self._suffices(common)).select("a", "b", similarity)

    def _with_both(self, pairs: DataFrame, *columns: str) -> DataFrame:
        pairs = pairs.select("a", "b")
        sets = self._linkable.select("doc_id", *columns)
        for side in "ab":
            pairs = pairs.join(
                sets.toDF(side, *(f"{name}_{side}" for name in columns)), side
            )
        return pairs

    def _suffices(self, common: Column) -> Column:
        union = col("size_a") + col("size_b") - common
        return common * self._ratio.denominator >= union * self._ratio.numerator


def find_near_copies(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, **more
) -> DataFrame:
    """Return the `components` of a `JaccardJoin`."""
    return JaccardJoin(docs, width, threshold, **more).components()


def _min_doc_id() -> Column:
    return F.min("doc_id").alias("first")
