"""Small synthetic corpora and reference implementations of the operators."""

import random
import re

from tokenizers import Tokenizer

from dayloom.llm.queries import VOCABULARY
from dayloom.llm.tokenizing import get_vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "two words",
    "ends with spaces  ",
    "it's 'll  do\n\n ok \n",
    "a\u00a0 b \u00a0c  \u2028d \u3000 e \x85f \x1cg \x00",
    "日本語の文 と 🙂 é É",
    "says <|endoftext|> in passing",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "size key digest bucket count first label offset point rule score shard target".split()


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def table(spark, rows, schema: str):
    """Create a DataFrame with extra columns that expose column name collisions."""
    extra_columns = [
        f"'extra' AS `{name}`" for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    ]
    return spark.createDataFrame(list(rows), schema).selectExpr("*", *extra_columns)


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_expected_token_ids(
    rows, end_id: int, vocabulary_name: str = VOCABULARY
) -> list[tuple[int, list[int]]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
