"""Queries that run each operator with default settings on a directory's ``documents`` or ``embeddings`` table.

For operators that return text or token ids, the query reports their sizes and digests.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from ebbline.llm import (
    boilerplate,
    byte_bpe,
    class_model,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeats,
    secret_scan,
    token_store,
)
from ebbline.llm.tokenizing import count_ids, tokenize
from ebbline.session import new_shared_path
from ebbline.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

PACKED_END_ID = 1
STORED_END_ID = 2

QUERY_STRIDE = 100
HOLDOUT_MODULUS = 10


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, whether its source is rejected, and whether the document is kept."""
    return quality.evaluate_documents(_documents(spark, data_dir))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove cross-site boilerplate and return each document's removed line count and cleaned text."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "source")
    return boilerplate.remove_boilerplate(docs, count_as="n_lines_removed").select(
        "doc_id", "n_lines_removed", "text"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that are duplicated in the corpus and return per-document removal statistics."""
    return repeats.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return maximal repeats of at least 400 bytes with all their occurrences."""
    return repeats.repeat_groups(_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return near_duplicates.jaccard_join(_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span and random forest prediction for each candidate secret, omitting the secret values."""
    findings = secret_scan.scan_secrets(_documents(spark, data_dir))
    return findings.select("doc_id", "start", "end", "kind", "probability", "is_secret")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based bigram model trained on a 90% split."""
    docs = _documents(spark, data_dir)
    held_out = (
        crc32(coalesce(col("doc_id").cast("string"), lit(""))) % HOLDOUT_MODULUS == 0
    )
    model = class_model.train_class_model(docs.where(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    return class_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    index = neighbours.build_index(read_table(spark, data_dir, "embeddings"))
    return neighbours.nearest_neighbours(index, col("vec_id") % QUERY_STRIDE == 0)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    ranks_path = tokenizer_file(BYTE_RANKS, tokenizer_dir)
    return byte_bpe.encode(
        _documents(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return the position of each chunk."""
    encoded = tokenize(
        _documents(spark, data_dir),
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        PACKED_END_ID,
    )
    return packing.pack_pieces(
        packing.split_into_pieces(encoded)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back, and return their offsets, token counts and checksums."""
    store_dir = output_dir or new_shared_path(spark, "tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    token_store.write_tokens(
        _documents(spark, data_dir), store_dir, tokenizer_path, STORED_END_ID
    )
    summary_cols = count_ids("ids").alias("n_tokens"), crc32("ids").alias("ids_crc32")
    return token_store.read_tokens(spark, store_dir).select(
        "doc_id", "start", *summary_cols
    )
