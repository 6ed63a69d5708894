"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from postflow.llm.chat import chat_digests, format_chats
from postflow.llm.decontamination import find_contamination
from postflow.llm.jaccard_join import SimilarityConfig, cluster_similar_documents
from postflow.llm.language_id import identify_languages, train_language_id
from postflow.llm.lattice import load_vocabulary
from postflow.llm.lm_scoring import score_documents, train_language_model
from postflow.llm.mixing import MixConfig, plan_mix
from postflow.llm.quality import (
    evaluate_quality,
    select_trusted_documents,
    train_quality_model,
)
from postflow.llm.secret_scan import PATTERN_KINDS, find_secrets
from postflow.llm.token_files import write_token_files
from postflow.llm.tokenizing import resolve_tokenizer_path
from postflow.llm.url_filter import ALLOW, BLOCK, UrlPolicy, classify_urls
from postflow.session import new_run_id, get_shared_folder
from postflow.sources.dataset import table_path

TOKENIZER, END_ID = "byte_bpe_50k.json", 2
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
MIX = MixConfig(weights=(5, 2, 1), scale=1.5, max_repeats=2)
URL_POLICY = UrlPolicy(
    {
        "org/": ALLOW,
        "example.org/es/": BLOCK,
        "example.org/en/1": BLOCK,
        "com/fr/": ALLOW,
        "com/de/": BLOCK,
    }
)

# The `_SQL` constants are naive DuckDB reference implementations used to validate query results.
_LOWER_TEXT = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(sf_dir, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`, splitting evenly by the CRC-32 of its id string."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_secrets(read(spark, sf_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose 4-word shingles have Jaccard similarity >= 0.85."""
    return cluster_similar_documents(
        read(spark, sf_dir, "documents"), SimilarityConfig(4, 0.85)
    )


JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality statistics and verdict, with trusted documents as the target."""
    docs = read(spark, sf_dir, "documents")
    trusted_docs = select_trusted_documents(docs, read(spark, sf_dir, "labels"))
    return evaluate_quality(docs, train_quality_model(trusted_docs, docs))


def lm_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability, holding out a seventh of them from training."""
    docs = read(spark, sf_dir, "documents")
    is_held_out = in_fold(2, 7)
    vocabulary = load_vocabulary(resolve_tokenizer_path(SUBWORD_VOCABULARY))
    scores = score_documents(
        docs, train_language_model(docs.filter(~is_held_out), vocabulary)
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    return export_tokens(read(spark, sf_dir, "documents"))


def export_tokens(docs: DataFrame) -> DataFrame:
    """Write token files to a new directory in the shared folder and return per-document metadata."""
    output_dir = f"{get_shared_folder(docs.sparkSession)}/tokens_{new_run_id()}"
    corpus = write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), END_ID
    )
    return corpus.read().select(
        "doc_id",
        "start",
        size("ids").cast("bigint").alias("n_tokens"),
        crc32("packed").alias("ids_crc32"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of them from training."""
    docs = read(spark, sf_dir, "documents")
    is_held_out = in_fold(0, 5)
    return identify_languages(
        docs, train_language_id(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").cast("bigint").alias("n_spans"),
    )


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: its matching words and benchmark items."""
    overlaps = find_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
DECONTAMINATION_SQL = f"""
WITH
items AS (
    SELECT item_id::VARCHAR AS item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE len(words) > 0),
windows AS (
    SELECT DISTINCT item_id, width, words[place:place + width - 1] AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - width + 1)) AS place FROM items)),
split AS (SELECT doc_id, coalesce({_PLAIN_WORDS}, []) AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, list(word) OVER onward AS run FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
passages AS (
    SELECT doc_id, place, run[1:width] AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM runs)),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM passages JOIN windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, n_hit, n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split JOIN found USING (doc_id)"""


def source_mixing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    return plan_mix(read(spark, sf_dir, "documents"), MIX).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def chat_formatting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format all conversations and return digests of each one's formatted text and loss mask."""
    return chat_digests(format_chats(read(spark, sf_dir, "conversations")))


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to the host link graph."""
    return classify_urls(read(spark, sf_dir, "pages"), URL_POLICY)
