"""Interleave sources at target weights using a proportionate-fair (Pfair) schedule."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import IntegralType

from sirenlake.llm.pfair import ScheduleCycle, assign_cycle_slots
from sirenlake.llm.rows import unwrap_row, wrap_row
from sirenlake.llm.skew import shuffle_sort_key, get_num_splits, with_shuffled_cumsum
from sirenlake.operators.joins import join_large, join_lookup
from sirenlake.operators.ordering import with_range_bucket
from sirenlake.session import materialize

BLOCK_SIZE = 16
# Fractional weights that need a longer cycle are rejected as unrounded. Integer weights may have any sum.
MAX_CYCLE_LENGTH = 2**16

Weights = Mapping[str | None, float] | DataFrame

_DEFAULT_SOURCE_KEY = ""
_UNWEIGHTED = -1


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Order documents ``(doc_id, source)`` so that every prefix of the mix follows ``weights``.

    Each source is shuffled and split into blocks of ``block_size`` documents. If ``size`` is given (e.g. a token
    count), blocks are measured in that unit and a document belongs to the block in which it starts. Block ``j`` of
    a source with normalized weight ``w`` is released at slot ``floor(j / w)`` and due before slot
    ``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline, so every source
    is always less than one block from its target share. The mix ends at the first slot whose source is exhausted
    after ``max_epochs`` epochs.

    Adds ``epoch``, ``block``, ``release``, ``deadline``, ``slot``, ``position`` (the document sort order) and
    ``selected`` (whether the row precedes the end of the mix), replacing existing columns with those names. Every
    row is returned once, plus once per additional epoch in which it is selected. Document text is not inspected.

    ``weights`` is a mapping or, to scale to any number of sources, a DataFrame ``(source, weight)`` of integer
    weights, which are summed per source. Deadline ties are broken by insertion order for a mapping, and by
    descending weight and then source name for a DataFrame.

    The weight for ``None`` is shared by the null source and all unlisted sources. Unweighted rows have no slot
    and are not selected. Sources with no documents are ignored, and the rest keep their relative proportions.
    Duplicate rows and null IDs are treated as regular documents, and a null or non-positive size counts as 1.
    Empty input returns an empty result.
    """
    if block_size < 1 or max_epochs < 1:
        raise ValueError("block_size and max_epochs must be at least 1")
    spark = docs.sparkSession
    rows = wrap_row(
        docs, doc_id=col("doc_id"), source=_source_key(), size=_row_size(size)
    )
    sources, cycle = _assign_streams(rows, _build_weight_table(spark, weights))
    sources = sources.withColumn(
        "n_blocks", _floor_div(col("load") + block_size - 1, lit(block_size))
    )
    slots = materialize(assign_cycle_slots(spark, cycle))
    block = col("block")
    weight = col("weight")
    stream_offset = col("before")

    def with_slot(blocks: DataFrame) -> DataFrame:
        joined = join_lookup(
            blocks.withColumn("turn_no", col("stream") + block % weight),
            slots,
            "turn_no",
            "left",
        )
        return joined.withColumn(
            "slot", _floor_div(block, weight) * cycle.length + col("slot")
        )

    end_slot = (
        with_slot(sources.withColumn("block", max_epochs * col("n_blocks")))
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    total_size = rows.agg(F.sum("size")).first()[0] or 0
    scheduled = with_slot(
        _with_cumulative_size(join_lookup(rows, sources, "source"), total_size, seed)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn(
            "block",
            col("epoch") * col("n_blocks") + _floor_div(stream_offset, lit(block_size)),
        )
    )
    # Use a decimal because the block index times the cycle length can overflow 64 bits.
    cycle_length = lit(cycle.length).cast("decimal(19, 0)")
    is_selected = coalesce(col("slot") < end_slot, lit(False))
    return unwrap_row(
        scheduled.where(is_selected | (col("epoch") == 0)),
        epoch=col("epoch"),
        block=block,
        release=_floor_div(block * cycle_length, weight),
        deadline=_floor_div((block + 1) * cycle_length + weight - 1, weight),
        slot=col("slot"),
        position=col("slot") * block_size + stream_offset % block_size,
        selected=is_selected,
    )


def tempered_weights(
    docs: DataFrame,
    temperature: float = 2.0,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
) -> DataFrame:
    """Return ``(source, weight)`` rows that downweight large sources and can be met in one epoch of ``docs``.

    A source no larger than the mean keeps its full size as its target. A larger source has the target
    ``mean * (size / mean) ** (1 / temperature)``. Every source, including null, gets its own weight: the exact
    number of blocks needed to hold its target size.
    """
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum(_row_size(size)).alias("size")
    )
    sizes = materialize(sizes)
    mean_size = sizes.agg(avg("size")).first()[0] or 1.0
    target_size = least(
        "size", ceil(mean_size * F.pow(col("size") / mean_size, 1 / temperature))
    )
    return sizes.select(
        "source",
        _floor_div(target_size + block_size - 1, lit(block_size)).alias("weight"),
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers proportional to ``weights``. Their sum is the cycle length."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    fractions = [Fraction(weight).limit_denominator(10**9) for weight in weights]
    scale = math.lcm(*(fraction.denominator for fraction in fractions))
    scaled_weights = [int(fraction * scale) for fraction in fractions]
    divisor = math.gcd(*scaled_weights) or 1
    if scale > 1 and sum(scaled_weights) > MAX_CYCLE_LENGTH * divisor:
        raise ValueError(
            f"round the weights so that they make at most {MAX_CYCLE_LENGTH} whole parts"
        )
    return [weight // divisor for weight in scaled_weights]


def pfair_slots(weights: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in one cycle of the repeating earliest-deadline-first schedule."""
    cycle = ScheduleCycle([(weight, 1) for weight in weights if weight])
    subtasks = list(cycle.play(0, cycle.length, {}))
    slots = iter(sorted(range(cycle.length), key=subtasks.__getitem__))
    return [list(islice(slots, weight)) for weight in weights]


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return each listed ``source`` with its integer ``weight`` and a ``precedence`` for breaking deadline ties."""
    if not isinstance(weights, DataFrame):
        columns = {
            "source": pa.array(list(weights), pa.string()),
            "weight": pa.array(to_integer_weights(list(weights.values())), pa.int64()),
            "precedence": pa.array(range(len(weights)), pa.int64()),
        }
        return spark.createDataFrame(pa.table(columns)).withColumn(
            "source", _source_key()
        )
    if (
        not isinstance(weights.schema["weight"].dataType, IntegralType)
        or not weights.where("weight < 0").isEmpty()
    ):
        raise ValueError(
            "a table of weights must hold whole numbers that are not negative"
        )
    source_weights = weights.groupBy(_source_key().alias("source")).agg(
        coalesce(F.sum("weight"), lit(0)).alias("weight")
    )
    return source_weights.withColumn("precedence", -col("weight"))


def _assign_streams(
    rows: DataFrame, weights: DataFrame
) -> tuple[DataFrame, ScheduleCycle]:
    """Map each source to its ``stream`` and that stream's ``weight`` and ``load`` (total size), and build the cycle.

    A stream's ID is the ID of its first subtask. Only counts are collected to the driver: one per range bucket and
    mapping entry or, for a DataFrame, distinct weight. There are fewer than ``sqrt(2 * cycle.length)`` such weights.
    """
    defaults = weights.where(col("source") == _DEFAULT_SOURCE_KEY).first() or {
        "weight": 0,
        "precedence": 0,
    }
    sizes = rows.groupBy("source").agg(F.sum("size").alias("load"))
    sources = join_large(
        sizes, weights.withColumn("owner", col("source")), "source", "left"
    )
    sources = materialize(
        sources.fillna(
            {
                "owner": _DEFAULT_SOURCE_KEY,
                "weight": defaults["weight"],
                "precedence": defaults["precedence"],
            }
        )
    )
    streams = sources.groupBy("precedence", "owner", "weight").agg(
        F.sum("load").alias("load")
    )
    streams = with_range_bucket(streams, ["precedence", "owner"])

    n_streams, n_subtasks = Counter(), Counter()
    bucket_counts = (
        streams.groupBy("range_no", "precedence", "weight").count().collect()
    )
    for range_no, precedence, weight, count in sorted(bucket_counts):
        n_streams[precedence, weight] += count
        n_subtasks[range_no] += weight * count
    cycle = ScheduleCycle(
        [(weight, count) for (_, weight), count in n_streams.items() if weight]
    )
    bucket_offsets = {
        "range_no": list(n_subtasks),
        "start": list(accumulate(n_subtasks.values(), initial=0))[:-1],
    }
    bucket_offsets = pa.table(
        bucket_offsets, pa.schema(dict.fromkeys(bucket_offsets, pa.int64()))
    )
    streams = streams.join(
        broadcast(rows.sparkSession.createDataFrame(bucket_offsets)), "range_no"
    )

    weight, bucket_window = col("weight"), Window.partitionBy("range_no").orderBy(
        "precedence", "owner"
    )
    stream_id = when(
        weight > 0, col("start") + F.sum(weight).over(bucket_window) - weight
    ).otherwise(_UNWEIGHTED)
    streams = streams.select(
        "owner",
        "load",
        stream_id.alias("stream"),
        when(weight > 0, weight).alias("weight"),
    )
    return (
        materialize(
            join_large(sources.select("source", "owner"), streams, "owner").drop(
                "owner"
            )
        ),
        cycle,
    )


def _with_cumulative_size(rows: DataFrame, total_size: int, seed: int) -> DataFrame:
    """Shuffle each stream and add ``before``, the exclusive cumulative size. Skewed streams are split across tasks."""
    needs_split = (col("load") > total_size / get_num_splits(rows.sparkSession)) | (
        col("stream") == _UNWEIGHTED
    )
    stream_sizes = dict(
        rows.where(needs_split).groupBy("stream").agg(F.sum("size")).collect()
    )
    shuffle_by = [lit(seed), col("doc_id")]
    size = col("size")
    stream_window = Window.partitionBy("stream").orderBy(
        shuffle_sort_key(shuffle_by), *shuffle_by
    )
    stream_offset = (
        F.sum(size).over(stream_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    split_rows = with_shuffled_cumsum(
        rows.where(needs_split), "stream", stream_sizes, shuffle_by, size, "before"
    )
    return split_rows.unionByName(
        rows.where(~needs_split).withColumn("before", stream_offset)
    )


def _source_key() -> Column:
    """Return a null-safe string join key for ``source`` that distinguishes null from the empty string."""
    return coalesce(
        concat(lit(":"), col("source").cast("string")), lit(_DEFAULT_SOURCE_KEY)
    )


def _row_size(size: Column | None) -> Column:
    return lit(1).cast("long") if size is None else greatest(size.cast("long"), lit(1))


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor.cast("long"))
