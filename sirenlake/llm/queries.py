"""Queries that run each corpus operator with production settings on its full input table in ``data_dir``."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, crc32, md5

from sirenlake.llm.embedding_dedup import find_embedding_duplicates
from sirenlake.llm.licenses import scan_licenses
from sirenlake.llm.line_dedup import remove_boilerplate
from sirenlake.llm.mixing import mix_sources, tempered_weights
from sirenlake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from sirenlake.llm.packing import pack_documents
from sirenlake.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from sirenlake.llm.topk_search import build_index, search
from sirenlake.llm.toxicity import ToxicityModel, train_toxicity
from sirenlake.llm.url_filter import apply_url_rules, build_url_rules
from sirenlake.llm.vectors import quantize
from sirenlake.session import ensure_parallelism
from sirenlake.sources.inputs import read_input

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
TOKENIZER_FILE = "byte_bpe_50k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    pages = read_input(spark, data_dir, PAGES).select("page_id", "url")
    return apply_url_rules(
        pages, build_url_rules(spark, ALLOWED_URLS, BLOCKED_URLS)
    ).drop("url")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors of every 50th embedding by quantized inner product, excluding self-matches."""
    vectors = read_input(spark, data_dir, EMBEDDINGS).select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return search(build_index(vectors), vectors.where(col("vec_id") % 50 == 0), k=5)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and component, linking same-label pairs with cosine similarity >= 0.93."""
    return find_embedding_duplicates(
        read_input(spark, data_dir, EMBEDDINGS), threshold=0.93
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that downweights large sources, and whether it is selected."""
    docs = read_input(spark, data_dir, DOCUMENTS).select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs)).drop("epoch")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category and the matched license sentence IDs."""
    scanned = scan_licenses(
        read_input(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )
    list_columns = (
        array_join(name, " ").alias(name) for name in ("licenses", "sentence_ids")
    )
    return scanned.select("doc_id", "category", *list_columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2,048-token sequences and a checksum of its token IDs."""
    chunks = pack_documents(_read_texts(spark, data_dir), tokenizer_path())
    checksum = arrow_udf(_crc32_checksums, "long")("ids", "length").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(words=3, threshold=0.85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in five or more sources, and return each document's line counts and cleaned text digest."""
    cleaned = remove_boilerplate(
        read_input(spark, data_dir, DOCUMENTS).select("doc_id", "source", "text")
    )
    digest_columns = F.length("text").cast("long").alias("n_chars"), md5("text").alias(
        "text_md5"
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", *digest_columns)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labeled documents, holding out 20% for evaluation."""
    labels = read_input(spark, data_dir, LABELS).where(~is_held_out())
    return train_toxicity(_read_texts(spark, data_dir), labels)


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set excluded from all training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def tokenizer_path(folder: str | None = None) -> str:
    """Return the path to the production tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_input(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    )


def _crc32_checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each chunk's token IDs as 32-bit integers, regardless of their stored width."""
    chunks = zip((chunk.as_buffer() for chunk in ids), lengths.to_pylist())
    uint32_ids = (
        np.frombuffer(chunk, f"<u{chunk.size // length}").astype("<u4")
        for chunk, length in chunks
    )
    return pa.array(map(zlib.crc32, uint32_ids), pa.int64())
