"""Five-stage pipeline that turns raw documents into token files for training.

Each stage consumes the previous stage's output. All but the last preserve the input schema,
including any extra columns. No stage truncates text, and every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postflow.llm.decontamination import drop_contaminated
from postflow.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from postflow.llm.language_id import keep_languages, train_language_id
from postflow.llm.mixing import mix_sources
from postflow.llm.queries import MIX, export_tokens, read
from postflow.session import materialize_as_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on `lang` and keep documents mainly in a known language.

    Drops null texts and texts with no letters. A null `lang` only excludes a row from training.
    """
    return keep_languages(docs, train_language_id(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster by 80% Jaccard similarity of 5-word shingles and keep the smallest id per cluster.

    Duplicate rows are kept once. Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to meet its target."""
    return mix_sources(docs, MIX)


def export(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return the location and checksum of each row, including duplicates."""
    return export_tokens(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", export),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
