"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output documents, and the input table directory. All but
the last return only the columns of ``documents``. Every stage accepts null and empty texts, null sources and
empty tables; repeated rows and rows without an id are dropped as duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sirenlake.llm.line_dedup import remove_boilerplate
from sirenlake.llm.mixing import mix_sources, tempered_weights
from sirenlake.llm.near_dedup import drop_near_duplicates
from sirenlake.llm.packing import pack_documents
from sirenlake.llm.queries import tokenizer_path, toxicity_model
from sirenlake.llm.tables import DOCUMENTS
from sirenlake.session import new_scratch_path, ensure_parallelism
from sirenlake.sources.inputs import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic by the classifier trained on the labels in ``sf_dir``."""
    scored = toxicity_model(spark, sf_dir).score(_select_document_columns(docs))
    return _select_document_columns(scored.where(col("predicted") == 0))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained only such lines.

    A cluster of duplicates counts once, so its lines are preserved and the next stage can deduplicate it.
    """
    cleaned = remove_boilerplate(_select_document_columns(docs), spare_copies=True)
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return _select_document_columns(
        cleaned.where(is_unchanged | col("text").rlike(r"\S")).withColumn(
            "n_chars", n_chars
        )
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster."""
    return drop_near_duplicates(_select_document_columns(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to their temperature-scaled weights, and interleave all sources evenly."""
    mixed = mix_sources(_select_document_columns(docs), tempered_weights(docs))
    return _select_document_columns(mixed.where("selected").orderBy("position"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk, with its token ids, a position in a 2,048-token sequence."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to a new directory under ``out_dir`` and read back as the next
    stage's input. ``out_dir`` defaults to a scratch path in the shared directory.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = ensure_parallelism(read_input(spark, sf_dir, DOCUMENTS))
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{out_dir}/{name}")
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENTS.columns)
