"""Predefined queries that each run a corpus operator over a full table in a data directory."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, regexp_extract, sha1

from dayloom.llm.embedding_dedup import find_near_duplicate_vectors
from dayloom.llm.exact_dedup import find_exact_copies
from dayloom.llm.frames import configure_arrow_batch_size
from dayloom.llm.html_extraction import extract_main_text
from dayloom.llm.jaccard import find_near_copies
from dayloom.llm.mixing import assign_cyclic_weights, mix_sources
from dayloom.llm.packing import pack_sequences, explode_pieces
from dayloom.llm.token_files import read_token_files, write_token_files
from dayloom.llm.tokenizing import get_vocabulary_path
from dayloom.llm.toxicity import fit_toxicity
from dayloom.llm.url_filter import classify_urls, create_listed_rules, mine_rules
from dayloom.llm.warc import read_archives, resolve_revisits, write_archives
from dayloom.sources.tables import read_table
from dayloom.workspace import Workspace

VOCABULARY = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def load_duckdb_sql(name: str) -> str:
    """Load the DuckDB statement in `sql/` that defines a query's expected result."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` and configure the session's Arrow batch size for large rows."""
    configure_arrow_batch_size(spark)
    return read_table(spark, data_dir, name)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels that aren't held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    return find_exact_copies(read_corpus_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each payload's size and digest."""
    folder = Workspace(spark).path("archives")
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), folder, revisit_bytes=1000
    )
    records = read_archives(spark, folder).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
        "stated_digest",
    )
    return resolve_revisits(records, "payload_bytes", "payload_digest").drop(
        "stated_digest"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each piece's location."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = explode_pieces(
        pack_sequences(docs, get_vocabulary_path(VOCABULARY), 2, capacity=1024)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return offsets, lengths and checksums."""
    folder = Workspace(spark).path("tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(docs, folder, get_vocabulary_path(VOCABULARY), end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with 3-word shingle Jaccard similarity >= 0.9."""
    return find_near_copies(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1, max_epochs=3
    ).amounts()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked based on its URL.

    Rules are mined from two kinds of label: the verdict of a listed rule if one matches, and
    otherwise the toxicity label of the document whose id appears in the URL path.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    listed_rules = create_listed_rules(spark, URL_RULES)
    doc_id = regexp_extract("path", "/([0-9]+)", 1).try_cast("bigint")
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled_pages = (
        classify_urls(pages, listed_rules)
        .withColumn("doc_id", doc_id)
        .join(labels, "doc_id", "left")
    )
    is_blocked = expr("if(rule IS NULL, toxic = 1, verdict = 'block')").alias("blocked")
    mined_rules = mine_rules(labelled_pages.select("url", is_blocked))
    return classify_urls(pages, listed_rules, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def near_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of embeddings with cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, removing boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
