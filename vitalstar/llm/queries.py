"""Jobs of the form ``(spark, data_dir)`` that run the corpus operators with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from vitalstar.llm.corpus import in_fold
from vitalstar.llm.decontamination import find_contamination
from vitalstar.llm.language_id import identify_languages, train_languages
from vitalstar.llm.lm_scoring import score_documents
from vitalstar.llm.maxscore import quantize, top_k
from vitalstar.llm.near_duplicates import group_near_duplicates
from vitalstar.llm.packing import chunk_documents, pack_chunks
from vitalstar.llm.quality import classify_quality
from vitalstar.llm.sharding import shuffle_into_shards
from vitalstar.llm.token_files import read_token_files, write_token_files
from vitalstar.sources.scratch import new_folder
from vitalstar.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def quality_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify document quality by perplexity under a model trained on the trusted documents."""
    documents = read_table(spark, data_dir, "documents")
    return classify_quality(documents, trusted_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"), 0.85)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, with a checksum of each chunk's token ids."""
    chunks = chunk_documents(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, SEPARATOR_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(chunks, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th id, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5, skip_own_id=True)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a fifth of them out of training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        documents, train_languages(documents.filter(~held_out))
    )
    languages = array_join("languages.lang", ",").alias("languages")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", languages
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    output_dir = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, end_id=0)
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards whose row counts differ by at most one."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    text = coalesce("text", lit(""))
    return shuffle_into_shards(documents, 40).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 16).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the corpus, holding out a seventh."""
    scores = score_documents(read_table(spark, data_dir, "documents"), ~in_fold(2, 7))
    held_out = (~col("trained_on")).alias("held_out")
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select("doc_id", held_out, *count_cols, "base_score", "score")
