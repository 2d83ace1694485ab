"""Tests for URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

from pyspark.sql.functions import col, lit, spark_partition_id

from sirenlake.llm.url_filter import apply_url_rules, build_url_rules
from tests.comparison import rows


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/🚒", k=rng.randint(0, 5)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = [random_host_and_path() for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (page_id, *max(matching_rules, default=(0, 0, "unlisted", None))[2:])
        )
    pages_df = spark.createDataFrame(
        enumerate(f"https://{host}{path}" for host, path in urls), ["page_id", "url"]
    )
    result_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(rules, ["host", "path", "verdict"]),
        default="unlisted",
    )
    assert rows(result_df, "page_id", "verdict", "rule") == expected


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    pages = [(None, "http://A.test", 1, "mine", "too")] * 2 + [(1, None, 2, None, None)]
    pages = spark.createDataFrame(
        pages, "page_id long, url string, Host int, key string, `row.lot` string"
    )
    rules = [("TEST", None, "block"), (None, "", "allow"), ("a.test", "", None)]
    result_df = apply_url_rules(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")
    )
    assert result_df.columns == [
        "page_id",
        "url",
        "host",
        "key",
        "row.lot",
        "path",
        "rule",
        "verdict",
    ]
    assert rows(result_df) == [
        *[(None, "http://A.test", "a.test", "mine", "too", "", "test", "block")] * 2,
        (1, None, "", None, None, "", None, "allow"),
    ]


def test_skewed_url_is_spread_across_partitions_even_without_rules(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pages_df = spark.range(8000).select(
        col("id").alias("page_id"), lit("http://hot.test/").alias("url")
    )
    result_df = apply_url_rules(pages_df, build_url_rules(spark))
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id(), "verdict").count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3
