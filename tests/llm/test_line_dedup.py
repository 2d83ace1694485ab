"""Tests for boilerplate removal on synthetic pages."""

import random

from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from sirenlake.llm.line_dedup import remove_boilerplate
from sirenlake.llm.skew import join_salted, salt_count
from tests.comparison import rows
from tests.llm.made_up import apply_random_edits, prose


def test_removes_only_lines_on_at_least_min_sites(spark):
    docs = [
        (1, "a", "menu\nown\n\nlocal\nmenu"),
        (1, "a", "other\nlocal\n menu\r\n"),
        (None, "b", "menu"),
        (None, "b", "menu"),
        (3, None, "local\n\nmenu"),
        (4, "c", None),
        (5, "c", ""),
    ]
    schema = "doc_id long, host string, text string, lines string, n_lines string"
    docs = spark.createDataFrame([(*row, "x", "y") for row in docs], schema)
    cleaned_df = remove_boilerplate(docs, site="host", min_sites=2)
    assert cleaned_df.columns == [*docs.columns, "n_removed"]
    assert rows(cleaned_df.drop("host")) == [
        *[(None, "", "x", 1, 1)] * 2,
        (1, "other\nlocal\n", "x", 4, 1),
        (1, "own\n\nlocal", "x", 5, 2),
        (3, "local\n", "x", 3, 1),
        (4, None, "x", 0, 0),
        (5, "", "x", 1, 0),
    ]


def test_lines_near_threshold_are_counted_exactly(spark):
    """Line ``n`` appears on ``n`` sites. At this low precision, the sketch estimate is off by several percent."""
    text = array_join(sequence(col("id") + 1, lit(900)).cast("array<string>"), "\n")
    docs_df = spark.range(900).select(
        col("id").alias("doc_id"), col("id").alias("source"), text.alias("text")
    )
    cleaned_row = (
        remove_boilerplate(docs_df, min_sites=400, sketch_bits=7)
        .where("doc_id = 0")
        .first()
    )
    assert cleaned_row.text.split("\n") == [str(number) for number in range(1, 400)]


def test_spare_copies_preserves_duplicate_articles_and_removes_templates(spark):
    rng = random.Random(0)
    article = "\n".join(prose(rng, 8) for _ in range(30))
    template = prose(rng, 120)
    bodies = (
        [article] * 2
        + [apply_random_edits(rng, article, 15) for _ in range(12)]
        + [prose(rng, 50) for _ in range(4)]
    )
    bodies.append(f"{article}\n{prose(rng, 300)}")
    pages = [(body, "menu") for body in bodies] + [
        (prose(rng, 40), template) for _ in range(5)
    ]
    docs = [(n, str(n), f"{header}\n{body}") for n, (body, header) in enumerate(pages)]
    cleaned_df = remove_boilerplate(
        spark.createDataFrame(docs, ["doc_id", "source", "text"]), spare_copies=True
    )
    assert {row.doc_id: (row.text, row.n_removed) for row in cleaned_df.collect()} == {
        n: (body, 1) for n, (body, _) in enumerate(pages)
    }


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    lines_df = spark.range(20_000).withColumn(
        "key", when(col("id") % 10 > 0, -1).otherwise(col("id"))
    )
    counts_df = lines_df.groupBy("key").count()
    joined_df = join_salted(
        lines_df, counts_df, "key", salt_count(counts_df, "key", "count"), ["id"]
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 20_000 / 4
