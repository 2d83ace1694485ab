"""Line-level deduplication: remove boilerplate lines that occur on many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sirenlake.functions.evaluation import evaluate_once
from sirenlake.llm.copy_families import filter_cross_family_lines
from sirenlake.llm.rows import unwrap_row, wrap_row
from sirenlake.llm.skew import MIN_SPLIT_ROWS, join_salted, salt_count
from sirenlake.operators.joins import join_large
from sirenlake.session import materialize, store_once

MIN_SITES = 5
SKETCH_BITS = 10

_MARGIN_STD_ERRORS = 6
_WHITESPACE_CHARS = " \t\r\v\f"


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = MIN_SITES,
    spare_copies: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from each ``(doc_id, text)`` document.

    Distinct sites are estimated with a HyperLogLog sketch per line hash, so the state per line is bounded however
    often it occurs. Lines whose estimate is within the error margin of the threshold are counted exactly. A line
    confined to fewer sites is kept regardless of how often it repeats.

    A widely syndicated article consists of frequent lines and would be removed from every site. With
    ``spare_copies``, a line must also occur in ``min_sites`` families of exact and near duplicates. Copies of an
    article of any length then keep its lines and lose the same surrounding boilerplate, so document-level
    deduplication can keep one of them.

    Returns every row with cleaned ``text``, ``n_lines`` and ``n_removed``, overwriting columns with those names.
    Lines are split on line feeds and trimmed for comparison. Blank lines are kept, a null text stays null and has
    zero lines, and null sites are not counted. Duplicate rows, rows with a null id and texts of any length are
    processed normally. Empty input gives an empty result.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    # Include the text hash in the join key to distinguish rows with duplicate or null ids.
    doc_key = struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))
    rows = wrap_row(
        docs, doc_key=doc_key, site=when(col(site).isNotNull(), xxhash64(site))
    )
    text = col("row.text")

    trimmed = btrim("line", lit(_WHITESPACE_CHARS))
    lines = rows.select(
        "doc_key", "site", posexplode(_split_lines(text)).alias("line_no", "line")
    ).where(trimmed != "")
    lines = lines.withColumns(
        {"line_hash": xxhash64(trimmed), "n_bytes": octet_length("line")}
    )
    lines = store_once(lines.drop("line"), "lines")

    boilerplate = _find_frequent_lines(lines, min_sites, sketch_bits)
    if spare_copies:
        text_hash = col("doc_key.text").alias("text_hash")
        frequent_lines = materialize(
            boilerplate.select(text_hash, "doc_key", "line_no", "line_hash", "n_bytes")
        )
        boilerplate = filter_cross_family_lines(
            rows.select(text_hash, text), frequent_lines, min_sites
        )
    removals = boilerplate.groupBy("doc_key").agg(
        collect_set(struct("line_no", "n_bytes")).alias("removals")
    )
    joined = join_large(rows, removals, "doc_key", "left").withColumn(
        "lines", evaluate_once(_split_lines(text))
    )

    kept_line_nos = array_except(
        sequence(lit(0), array_size("lines") - 1), "removals.line_no"
    )
    cleaned = array_join(
        transform(kept_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    return unwrap_row(
        joined.withColumn(
            "cleaned",
            evaluate_once(when(col("removals").isNull(), text).otherwise(cleaned)),
        ),
        text=col("cleaned"),
        n_lines=coalesce(array_size("lines"), lit(0)).cast("long"),
        n_removed=coalesce(array_size("removals"), lit(0)).cast("long"),
    )


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return all occurrences of the lines found on at least ``min_sites`` distinct sites."""
    n_sites = col("n_sites")
    n_rows = col("n_rows")
    line_stats = lines.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
        count("*").alias("n_rows"),
    )
    line_stats = materialize(line_stats.where(n_rows >= min(min_sites, MIN_SPLIT_ROWS)))
    margin = math.ceil(
        min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    candidate_hashes = line_stats.where(n_sites >= min_sites - margin).select(
        "line_hash", "n_sites"
    )
    n_salts = salt_count(line_stats, "line_hash", "n_rows")
    salt_cols = ["doc_key", "line_no"]
    candidates = materialize(
        join_salted(lines, candidate_hashes, "line_hash", n_salts, salt_cols)
    )

    above_margin = n_sites > min_sites + margin
    borderline = candidates.where(~above_margin)
    exact_counts = borderline.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.where(n_sites >= min_sites).select("line_hash")
    return candidates.where(above_margin).unionByName(
        join_salted(borderline, confirmed, "line_hash", n_salts, salt_cols)
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")
