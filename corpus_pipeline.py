"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input schema, including any extra columns.
Texts are never truncated, and every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard_join import drop_near_duplicates
from tallyhouse.llm.language_id import drop_ambiguous_language, fit_language_id_model
from tallyhouse.llm.piece_encoding import encode_documents
from tallyhouse.llm.queries import load_sentencepiece_model, read
from tallyhouse.runtime import new_scratch_path


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are ambiguous among the ``lang`` labels.

    Rows are classified by text only, even if ``lang`` is null or the id is null or duplicated.
    """
    return drop_ambiguous_language(docs, fit_language_id_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest id per text; null text equals empty, null ids rank lowest."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark n-gram, regardless of id; null texts never match."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    A null or empty text produces no token ids.
    """
    return encode_documents(docs, load_sentencepiece_model())


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the session's shared scratch directory and read
    back, so losing an executor only requires recomputing its partitions of the current stage.
    """
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
