"""Predefined corpus queries over a dataset directory, each taking ``(spark, data_dir)``.

Queries run the operators with production settings and return digests in place of large outputs.
Those that write files use a new directory under ``spark.checkpoint.dir`` and report on the data
read back. Tokenizer files are resolved from the directory set by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickboard.llm.bpe import encode_documents
from tickboard.llm.frames import spread
from tickboard.llm.packing import pack_documents
from tickboard.llm.quality import evaluate_document_quality
from tickboard.llm.repeated_passages import find_repeated_passages
from tickboard.llm.secret_formats import NON_CHECKSUMMED_FORMATS
from tickboard.llm.simhash import find_near_duplicate_groups
from tickboard.llm.token_files import read_token_files, write_token_files
from tickboard.llm.tokenization import resolve_tokenizer_path
from tickboard.llm.top_k import quantise, top_k_search
from tickboard.llm.toxicity import score_toxicity, train_toxicity
from tickboard.llm.warc import build_page_catalogue, read_warc, write_warc
from tickboard.session import scratch_folder
from tickboard.sources.dataset import get_table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``labels`` or ``embeddings`` table."""
    return spread(spark.read.parquet(get_table_path(data_dir, table_name)))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, rule failures, host status and ``kept`` flag."""
    evaluated_docs = evaluate_document_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["too_short", "repeated_words"])
    )
    return evaluated_docs.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        F.round("host_failure_rate", 9).alias("host_failure_rate"),
        "host_rejected",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "token-files")
    documents = spark.read.parquet(get_table_path(data_dir, "documents"))
    write_token_files(
        documents, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and return a catalogue of the records read back."""
    output_dir = scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return build_page_catalogue(read_warc(spark, output_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    deduplicated = find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk within packed 2048-token sequences."""
    return packing_report(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def packing_report(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` and return each chunk's position, token ids and their checksum."""
    return pack_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with a quarter of the labels held out, then score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    train_labels = spark.read.parquet(get_table_path(data_dir, "labels")).filter(
        ~is_held_out
    )
    offsets = F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end))
    return score_toxicity(documents, train_toxicity(documents, train_labels)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("spans"),
    )
