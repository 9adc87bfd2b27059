"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last are filters that preserve
the input schema. Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` (keeping
the lexicographically greatest text), and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from vitalstar.llm.corpus import deduplicate_by_id, store, anti_join_documents
from vitalstar.llm.decontamination import find_contamination
from vitalstar.llm.language_id import identify_languages, train_languages
from vitalstar.llm.near_duplicates import group_near_duplicates
from vitalstar.llm.packing import chunk_documents, pack_chunks
from vitalstar.llm.quality import classify_quality
from vitalstar.llm.queries import SEPARATOR_ID, SEQUENCE_TOKENS, trusted_documents
from vitalstar.sources.tables import read_table

MIN_EXPLAINED_RATIO = 0.5
SIMILARITY_THRESHOLD = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are less than half explained by known languages.

    The model is trained on the documents' own language labels. If there are no labels, languages
    cannot be identified, so every document that contains a letter is kept.
    """
    model = train_languages(docs)
    if not model.languages:
        return deduplicate_by_id(docs).filter(col("text").rlike(r"\p{L}"))
    unknown_df = identify_languages(docs, model).filter(
        col("explained") < MIN_EXPLAINED_RATIO
    )
    return anti_join_documents(deduplicate_by_id(docs), unknown_df)


def keep_fluent_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those with perplexity far above trusted text in their language."""
    quality_df = classify_quality(docs, trusted_documents(spark, sf_dir))
    return anti_join_documents(deduplicate_by_id(docs), quality_df.filter("NOT kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and all documents without words."""
    return anti_join_documents(
        deduplicate_by_id(docs),
        group_near_duplicates(docs, SIMILARITY_THRESHOLD).filter("NOT kept"),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return anti_join_documents(
        deduplicate_by_id(docs), contamination_df.filter("size(hit_words) > 0")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position. Null text is treated as empty."""
    chunks_df = chunk_documents(docs, SEQUENCE_TOKENS, SEPARATOR_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(chunks_df, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_fluent_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
