"""Classify URLs with allow/block lists, falling back to association rules mined from labels."""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_sort,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from dayloom.llm.frames import named, total
from dayloom.operators.groups import repeat_rows
from dayloom.operators.reuse import cached
from dayloom.session import get_shuffle_partitions
from dayloom.workspace import materialize

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def create_listed_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the allow/block list for `classify_urls` from (verdict, host, path) tuples."""
    return spark.createDataFrame(
        rules, "verdict string, host string, path string"
    ).coalesce(1)


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_examples: int = 5,
    min_confidence: float = 0.9,
    max_tokens: int = 4,
    url_column: str = "url",
    label_column: str = "blocked",
) -> DataFrame:
    """Mine association rules for blocked URLs and return their tokens, support and confidence.

    FP-growth finds itemsets of up to `max_tokens` tokens, from anywhere in a URL of any length,
    that occur in at least `min_support` (a fraction) and `min_examples` (a count) of the blocked
    URLs. An itemset becomes a rule if at least `min_confidence` of the labelled URLs containing it
    are blocked and no proper subset is a rule. When tokens occur in exactly the same labelled
    URLs, only the lexicographically smallest is used in combinations.

    Null labels and URLs are ignored, and duplicate rows are each counted. Returns no rules if
    there are too few blocked URLs.
    """
    if max_tokens < 1:
        raise ValueError("rule_tokens must be positive")
    token_sets = materialize(
        labelled_urls.select(named(url_column), named(label_column).cast("boolean"))
        .toDF("url", "blocked")
        .dropna()
        .groupBy(_extract_url_tokens().alias("held"))
        .agg(count("*").alias("urls"), count_if("blocked").alias("blocked"))
    )
    min_count = max(
        1, min_examples, math.ceil(min_support * total(token_sets, col("blocked")))
    )
    metrics = expr("sum(blocked) AS support"), expr(
        "sum(blocked) / sum(urls) AS confidence"
    )
    is_frequent = col("support") >= min_count
    is_confident = col("confidence") >= min_confidence

    frequent_tokens = materialize(
        token_sets.withColumn("kind", xxhash64("held"))
        .select("kind", "urls", "blocked", explode("held").alias("token"))
        .groupBy("token")
        .agg(*metrics, bit_xor("kind").alias("holders"))
        .filter(is_frequent)
    )
    # Exclude single-token rules, since any itemset containing one would be redundant.
    candidate_tokens = (
        frequent_tokens.filter(~is_confident)
        .groupBy("holders")
        .agg(F.min("token").alias("token"))
    )
    itemsets = _find_frequent_itemsets(
        _build_baskets(token_sets, candidate_tokens, max_tokens), min_count, max_tokens
    )
    rules = materialize(
        _match_token_rules(token_sets, col("held"), itemsets)
        .groupBy("tokens")
        .agg(*metrics)
        .union(frequent_tokens.select(array("token"), "support", "confidence"))
        .filter(is_frequent & is_confident)
    )
    supersets = _match_token_rules(
        rules.select(col("tokens").alias("wider")), col("wider"), rules
    )
    redundant = supersets.filter("wider != tokens").select(col("wider").alias("tokens"))
    return materialize(rules.join(redundant, "tokens", "anti"))


def classify_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, mined_rule and url for every row.

    A listed rule matches by path prefix on its host and all subdomains. The longest match wins;
    ties go to `block`, then to the lexicographically greatest rule. If no listed rule matches, a
    URL is blocked when it contains all tokens of a mined rule and allowed otherwise. Both rule
    types are matched with joins, so either table may be large.

    A null URL, or one without `://`, has an empty host and path and is allowed. Rows are
    classified independently, so null and duplicate IDs are safe. Empty input returns an empty
    DataFrame.
    """
    url = named(url_column)
    urls = materialize(
        pages.select(
            monotonically_increasing_id(),
            named(id_column),
            _extract_host(url),
            _extract_url_part(url, 2),
            url,
        ).toDF("row", "page_id", "host", "path", "url")
    )
    classified = urls.join(
        _match_longest_rule(urls, materialize(listed_rules)), "row", "left"
    )
    if mined_rules is None:
        classified = classified.withColumn(
            "mined_rule", lit(None).cast("array<string>")
        )
    else:
        matches = _match_token_rules(
            urls.select("row", _extract_url_tokens().alias("held")),
            col("held"),
            mined_rules,
        )
        best_rule = max_by("tokens", struct("confidence", "support", "tokens"))
        classified = classified.join(
            matches.groupBy("row").agg(best_rule.alias("mined_rule")), "row", "left"
        )
    fallback_verdict = when(col("mined_rule").isNull(), "allow").otherwise("block")
    classified = classified.withColumn("verdict", coalesce("verdict", fallback_verdict))
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "url"
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _AFTER_SCHEME, group), lit(""))


def _extract_host(url: Column) -> Column:
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def _match_longest_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Find each URL's longest matching rule by joining on host suffixes up to max rule depth."""
    rules = listed_rules.dropna().select(
        translate("host", _UPPER, _LOWER), "path", "verdict"
    )
    rules = rules.toDF("domain", "prefix", "verdict")
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    matches = (
        urls.select("row", "path", explode(array_distinct(suffixes)).alias("domain"))
        .join(rules, "domain")
        .filter(startswith("path", "prefix"))
        .withColumn("rule", concat("domain", "prefix"))
    )
    longest_match = F.max(struct(length("rule"), "verdict", "rule")).alias("best")
    return (
        matches.groupBy("row")
        .agg(longest_match)
        .select("row", "best.rule", "best.verdict")
    )


def _extract_url_tokens() -> Column:
    """Return the distinct alphabetic tokens in the host, path and query, prefixed by URL part."""

    def tokenize(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(col("url"), group)), lit(r"\p{L}+"), 0
        )
        return transform(
            array_distinct(words), lambda word: concat(lit(f"{part}:"), word)
        )

    return concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))


def _build_baskets(
    token_sets: DataFrame, candidate_tokens: DataFrame, max_tokens: int
) -> DataFrame:
    """Build small baskets such that any `max_tokens` tokens of a blocked URL co-occur in one.

    A frequent basket of n tokens has 2 ** n frequent itemsets. To bound this, a URL's tokens are
    split into pairs, and each combination of `max_tokens` pairs forms a basket. This can overcount
    an itemset but never undercounts it; exact counts are computed afterwards.
    """
    blocked = token_sets.filter("blocked > 0").withColumn("kind", xxhash64("held"))
    postings = blocked.select("kind", "blocked", explode("held").alias("token"))
    # Materialize this join separately so skewed partitions can be split if most URLs share a token.
    df = (
        materialize(postings.join(materialize(candidate_tokens), "token", "semi"))
        .groupBy("kind", "blocked")
        .agg(sort_array(collect_set("token")).alias("tokens"))
    )
    num_pairs = greatest(ceil(size("tokens") / 2), lit(max_tokens)).cast("int")
    selected_pairs, start = [], lit(0)
    for i in range(max_tokens):
        pair_column = f"pair_{i}"
        df = df.withColumn(
            pair_column, explode(sequence(start, num_pairs - max_tokens + i))
        )
        selected_pairs.append(F.slice("tokens", 2 * col(pair_column) + 1, 2))
        start = col(pair_column) + 1
    basket_counts = df.groupBy(concat(*selected_pairs).alias("items")).agg(
        F.sum("blocked").alias("times")
    )
    return repeat_rows(basket_counts, "times")


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return itemsets of 2 to `max_tokens` tokens that occur in at least `min_count` baskets."""
    with cached(baskets.select("items")) as items:
        min_support = min(1.0, (min_count - 0.5) / max(1, items.count()))
        fp_growth = FPGrowth(
            minSupport=min_support,
            numPartitions=get_shuffle_partitions(items.sparkSession),
        )
        itemsets = fp_growth.fit(items).freqItemsets.filter(
            size("items").between(2, max_tokens)
        )
        return materialize(itemsets.select(array_sort("items").alias("tokens")))


def _match_token_rules(
    df: DataFrame, row_tokens: Column, rules: DataFrame
) -> DataFrame:
    """Join each row to the rules whose tokens are a subset of `row_tokens`.

    The inverted index keys each rule only by its rarest token across all rules.
    """
    postings = rules.withColumn("token", explode("tokens"))
    index = (
        postings.join(postings.groupBy("token").count(), "token")
        .groupBy(*rules.columns)
        .agg(min_by("token", struct("count", "token")).alias("token"))
    )
    candidates = df.withColumn("token", explode(row_tokens)).join(
        materialize(index), "token"
    )
    return candidates.filter(size(array_except("tokens", row_tokens)) == 0)
