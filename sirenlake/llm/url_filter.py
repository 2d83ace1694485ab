"""Allow and block lists for URLs, applied with a sort-merge range join in pure Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    substring,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from sirenlake.llm.rows import unwrap_row, wrap_row
from sirenlake.llm.skew import get_num_splits
from sirenlake.operators.joins import join_large
from sirenlake.session import materialize

ALLOW, BLOCK = "allow", "block"
SAMPLED_ROWS_PER_RANGE = 8

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_BOUNDARY_BYTES = 256
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_HIGH_SENTINEL = b"\xff"
_LOW_SENTINEL = -1


def build_url_rules(
    spark: SparkSession, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a rules table from entries like ``example.org/docs/``: a host followed by a path prefix."""
    entries = [(*entry.partition("/"), ALLOW) for entry in allow] + [
        (*entry.partition("/"), BLOCK) for entry in block
    ]
    rows = [
        {"host": host, "path": slash + rest, "verdict": verdict}
        for host, slash, rest, verdict in entries
    ]
    schema = pa.schema(dict.fromkeys(["host", "path", "verdict"], pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` to each page ``(page_id, url)``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    With its labels reversed, a host and its subdomains form one key interval, as do the paths under a prefix. One
    sweep-line pass finds each URL's most specific listed host, and a second finds the rules matching its path.
    Neither pages nor rules are broadcast, so lists may have many millions of entries.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path from
    there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``. Every row is evaluated,
    including duplicates and rows with a null id, regardless of URL length. A null rule path is treated as empty,
    and rules with a null host or verdict are ignored. The four new columns overwrite any of the same name.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls = wrap_row(
        pages,
        host=_ascii_lower(host),
        path=path,
        lot=shiftrightunsigned(xxhash64("page_id"), 1),
    )
    urls = urls.withColumn("key", _reversed_host_key(col("host")))
    sampled_urls = materialize(_sample_rows(urls.select("key", "path", "lot")))

    rule_host = _ascii_lower(col("host"))
    rule_path = coalesce("path", lit(""))
    rule_text = concat(rule_host, rule_path)
    precedence = (
        length(rule_text).alias("length"),
        length(rule_host).alias("host_length"),
        "verdict",
    )
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _reversed_host_key(rule_host).alias("key"),
        rule_path.alias("path"),
        struct(*precedence, rule_text.alias("text")).alias("rule"),
    )
    listed_hosts = materialize(rules.select("key").distinct())
    host_matcher = PrefixMatcher(
        listed_hosts.withColumn("entry", col("key")), sampled_urls
    )

    # A listed host inherits the rules of its parent domains, so a URL only needs its most specific listed host.
    ancestors = host_matcher.stacks(listed_hosts.withColumn("lot", lit(0).cast("long")))
    ancestors = ancestors.select(
        col("key").alias("closest"), explode("stack").alias("key")
    )
    inherited_rules = join_large(ancestors, rules, "key").groupBy(
        _path_key(col("closest")).alias("key")
    )

    def with_path_key(df: DataFrame) -> DataFrame:
        closest_host = coalesce(try_element_at("stack", lit(-1)), lit(b""))
        return (
            host_matcher.stacks(df)
            .withColumn("key", _path_key(closest_host))
            .drop("stack")
        )

    path_matcher = PrefixMatcher(
        materialize(inherited_rules.agg(F.max("rule").alias("entry"))),
        with_path_key(sampled_urls),
    )
    best_rule = array_max("stack")
    verdict = coalesce(best_rule["verdict"], lit(default))
    matched = path_matcher.stacks(with_path_key(urls))
    return unwrap_row(
        matched,
        host=col("host"),
        path=col("path"),
        rule=best_rule["text"],
        verdict=verdict,
    )


class PrefixMatcher:
    """Matches each row's binary ``key`` to the entries of all listed prefixes of that key.

    ``prefixes`` has one row ``(key, entry)`` per prefix, each of which defines a key interval. The key space is
    range-partitioned using a ``sample`` of the rows. ``lot`` is a non-negative random salt: a boundary may fall
    between salts of the same key, which spreads a hot key across tasks. Boundaries never affect the result.
    """

    def __init__(self, prefixes: DataFrame, sample: DataFrame) -> None:
        start = col("key")
        end = concat("key", lit(_HIGH_SENTINEL))
        min_salt = lit(_LOW_SENTINEL).cast("long")
        self._cuts = _cuts(
            sample.select("key", "lot").union(
                _sample_rows(prefixes).select("key", min_salt)
            )
        )

        # Replicate an interval's start and end events to every range that it overlaps.
        overlapping_ranges = sequence(
            self._range_of(start, min_salt), self._range_of(end, min_salt)
        )
        endpoints = array(
            *(
                struct(key.alias("key"), lit(step).alias("step"))
                for key, step in ((start, 1), (end, -1))
            )
        )
        replicated = prefixes.withColumn("range_no", explode(overlapping_ranges))
        self._edges = replicated.select(
            "range_no", "entry", min_salt.alias("lot"), inline(endpoints)
        )
        depths = self._edges.select(self._so_far(F.sum("step")).alias("depth"))
        self._height = depths.agg(F.max("depth")).first()[0] or 1

    def stacks(self, df: DataFrame) -> DataFrame:
        """Add a ``stack`` array with the entries of all prefixes matching each row's key, shortest prefix first."""
        points = df.withColumns(
            {"range_no": self._range_of(col("key"), col("lot")), "step": lit(0)}
        )
        events = points.unionByName(self._edges, allowMissingColumns=True)
        events = events.withColumn("depth", self._so_far(F.sum("step")).cast("int"))
        # Intervals nest, so each level of the stack holds the entry that was last pushed at that depth.
        push_depth = when(col("step") == 1, col("depth"))
        levels = [
            last(when(push_depth == level + 1, col("entry")), True)
            for level in range(self._height)
        ]
        stack = F.slice(array(*map(self._so_far, levels)), 1, col("depth"))
        return (
            events.withColumn("stack", stack)
            .where(col("step") == 0)
            .select(*df.columns, "stack")
        )

    @staticmethod
    def _so_far(aggregate: Column) -> Column:
        window = Window.partitionBy("range_no").orderBy("key", "lot")
        return aggregate.over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def _range_of(self, key: Column, salt: Column) -> Column:
        """Return the range index of ``(key, salt)``: the number of boundaries at or before it, by binary search."""
        if not self._cuts:
            return lit(0)
        boundaries = expr(
            "array({})".format(
                ",".join(f"struct(X'{k.hex()}', {s}L)" for k, s in self._cuts)
            )
        )
        position = struct(key.alias("col1"), salt.alias("col2"))
        strides = lit([2**bit for bit in reversed(range(len(self._cuts).bit_length()))])

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                try_element_at(boundaries, index + stride) <= position, index + stride
            ).otherwise(index)

        return F.aggregate(strides, lit(0), search_step)


def _sample_rows(df: DataFrame) -> DataFrame:
    sample_size = SAMPLED_ROWS_PER_RANGE * get_num_splits(df.sparkSession)
    return df.sample(sample_size / max(sample_size, df.count()), seed=0)


def _cuts(sample: DataFrame) -> Sequence[tuple[bytes, int]]:
    positions = sample.select(substring("key", 1, _MAX_BOUNDARY_BYTES), "lot").collect()
    return sorted({(bytes(key), salt) for key, salt in positions})[
        SAMPLED_ROWS_PER_RANGE::SAMPLED_ROWS_PER_RANGE
    ]


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _reversed_host_key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``; the trailing dot limits prefix matches to whole labels."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit(".")).cast("binary")


def _path_key(host_key: Column) -> Column:
    return concat(host_key, lit(b"/"), col("path").cast("binary"))
