"""Split a single-file JSON archive, of any size and with or without line breaks, into small files.

Tasks read chunks of the file in parallel. A task cannot know whether its chunk starts inside a string, or at what
nesting depth, so it counts quotes and brackets and finds the first minimum-depth comma for both cases: starting
inside and outside a string. Prefix sums of those counts then give each chunk's actual parser state, which
determines whether the top-level array can be split at that comma.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    count_if,
    left,
    length,
    lit,
    posexplode,
    sort_array,
    struct,
    substr,
    when,
)

from sirenlake.functions.json_structure import StructuralIndex
from sirenlake.operators.ordering import with_prefix_sum
from sirenlake.session import store_once
from sirenlake.sources import bodies, files
from sirenlake.sources.archive import FILE_BYTES, Archive

# Used as the scan's line separator: every record ends with a closing brace, and no escape sequence contains one.
_DELIMITER = "}"
_CHUNK_ORDER = ["split_start", "stretch_no"]
_SCAN_STATE_COLUMNS = [
    f"{name}_{start}"
    for start in ("outside", "inside")
    for name in ("change", "comma", "comma_depth")
]
_CHUNK_STATS_COLUMNS = [*_CHUNK_ORDER, "n_bytes", "n_quotes", *_SCAN_STATE_COLUMNS]


class CorruptArchiveError(ValueError):
    """Raised when an archive file is not a single complete JSON array in its city's layout."""


def split_archive_file(
    path: str, target: Archive, file_bytes: int = FILE_BYTES
) -> None:
    """Copy the JSON array at ``path`` to an empty archive, in order, as files of about ``file_bytes``.

    The text is split only between array elements and is otherwise unchanged, so responses stay intact and
    every field is preserved verbatim. Nothing is written if the file is missing or any part of it is corrupt.
    """
    spark = target.spark
    n_bytes = files.size(target.spark, path)
    if n_bytes is None:
        raise FileNotFoundError(f"{path} is not a file")
    target.require_empty()
    scan = spark.read.text(path, lineSep=_DELIMITER).select(
        "_metadata.file_block_start", col("value").cast("binary")
    )
    schema = ", ".join(
        ["text binary", *(f"{name} long" for name in _CHUNK_STATS_COLUMNS)]
    )
    chunks = store_once(
        scan.mapInArrow(partial(_build_chunks, size=file_bytes), schema), "stretches"
    )

    new_files = store_once(
        _regroup_into_files(_with_first_split_point(chunks)), "split"
    )
    decoded = bodies.decode(
        new_files,
        bodies.record_schema(["incident_number"]),
        target.city.nested,
        as_written=False,
    )
    is_empty_array = col("body").rlike(r"\A\s*\[\s*\]")
    counts = (
        count("*"),
        count_if(~bodies.is_readable()),
        count_if(is_empty_array),
        F.sum("n_bytes"),
    )
    n_files, n_unreadable, n_empty, n_scanned_bytes = decoded.agg(*counts).first()
    # An empty array among multiple output files indicates a stray comma in the input.
    is_valid = n_files and not n_unreadable and (n_files == 1 or not n_empty)
    if not is_valid or n_scanned_bytes != n_bytes + len(_DELIMITER):
        raise CorruptArchiveError(
            f"{path} is not a complete JSON list in the layout of {target.city.name}"
        )
    target.add_files(new_files, ids=range(1, n_files + 1))


def _build_chunks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate the scanned fragments, with their delimiters restored, into chunks of about ``size`` bytes."""

    def concat_fragments(fragments: Iterator[tuple[int, bytes]]) -> Iterator[bytes]:
        buffer = bytearray()
        for _, fragment in fragments:
            buffer += fragment + _DELIMITER.encode()
            if len(buffer) >= size:
                yield bytes(buffer)
                buffer.clear()
        if buffer:
            yield bytes(buffer)

    schema = pa.schema(
        {"text": pa.binary(), **dict.fromkeys(_CHUNK_STATS_COLUMNS, pa.int64())}
    )
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for split_start, fragments in groupby(rows, key=itemgetter(0)):
        for chunk_no, text in enumerate(concat_fragments(fragments)):
            index = StructuralIndex(text)
            stats = (
                len(text),
                index.n_quotes,
                *_scan_nesting(index, False),
                *_scan_nesting(index, True),
            )
            yield pa.record_batch(
                [[value] for value in (text, split_start, chunk_no, *stats)],
                schema=schema,
            )


def _scan_nesting(
    index: StructuralIndex, starts_in_string: bool
) -> tuple[int, int | None, int | None]:
    """Return a chunk's net depth change, and the offset and relative depth of its first minimum-depth comma."""
    depth = index.least_comma_depth(starts_in_string)
    comma_offset = (
        None
        if depth is None
        else index.top_level_commas(starts_in_string, 1 - depth)[0]
    )
    return index.depth_change(starts_in_string), comma_offset, depth


def _with_first_split_point(chunks: DataFrame) -> DataFrame:
    """Add ``cut``, the offset of each chunk's first comma between top-level array elements, or null if none."""

    def resolve_stat(name: str) -> Column:
        return when(col("quotes_before") % 2 == 1, col(f"{name}_inside")).otherwise(
            col(f"{name}_outside")
        )

    with_quotes = with_prefix_sum(
        chunks, _CHUNK_ORDER, col("n_quotes"), "quotes_before", block_bits=0
    )
    with_depth = with_prefix_sum(
        with_quotes, _CHUNK_ORDER, resolve_stat("change"), "depth", block_bits=0
    )
    # Only a corrupt file has commas outside its array. Splitting there too keeps the unreadable parts small.
    can_split = col("depth") + resolve_stat("comma_depth") <= 1
    return with_depth.withColumn(
        "cut", when(can_split, resolve_stat("comma")).cast("int")
    )


def _regroup_into_files(chunks: DataFrame) -> DataFrame:
    """Close and reopen the array at each split point, returning ``file_id``, ``body`` and the ``n_bytes`` scanned."""
    text = col("text")
    cut = col("cut")
    file_id = col("cuts_before") + 1
    numbered = with_prefix_sum(
        chunks, _CHUNK_ORDER, cut.isNotNull().cast("long"), "cuts_before", block_bits=0
    )
    head = concat(substr(text, lit(1), cut), lit(b"]"))
    tail = concat(lit(b"["), substr(text, cut + 2))
    parts = posexplode(
        when(cut.isNull(), array(text)).otherwise(array(head, tail))
    ).alias("side", "part")
    sorted_parts = sort_array(
        collect_list(struct(*_CHUNK_ORDER, col("part").cast("string").alias("part")))
    )
    by_file = numbered.select("*", parts).groupBy(
        (file_id + col("side")).alias("file_id")
    )
    # Only the last file ends with a delimiter: the extra one appended to the input's final fragment.
    body = col("body")
    trimmed = when(body.endswith(_DELIMITER), left(body, length(body) - 1)).otherwise(
        body
    )
    n_bytes = F.sum(when(col("side") == 0, col("n_bytes"))).alias("n_bytes")
    return by_file.agg(
        array_join(sorted_parts["part"], "").alias("body"), n_bytes
    ).withColumn("body", trimmed)
