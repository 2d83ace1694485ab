"""Tests for secret scanning. All credentials here are fake, made of random characters."""

import random
import string

import pytest
from pyspark.sql.functions import col, when

from sirenlake.llm.secret_candidates import (
    FEATURE_NAMES,
    find_candidate_spans,
    extract_features,
)
from sirenlake.llm.secret_scan import find_candidates, scan_secrets, train_secret_filter
from tests.comparison import rows
from tests.llm.made_up import prose

TOKEN = "q8Zr2LxW0vTn5KdA7mYc"


def make_labeled_snippets(spark, seed: int):
    """Generate labeled snippets for the secret classifier.

    Each negative differs from a secret in one feature: preceding word, dictionary words, character transitions or path.
    """
    rng, snippets = random.Random(seed), []
    for doc_id in range(600):
        alphabet = rng.choice([string.hexdigits[:16], string.ascii_letters])
        token = "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        placeholder = "_".join(
            rng.choices(["your", "default", "client", "value", "here", "replace"], k=4)
        )
        line, path, is_secret = rng.choice(
            [
                (f"password={token}", "app/main.py", True),
                (f'api_key = "{token}"', ".env", True),
                (f"Bearer {token}", None, True),
                (f"commit {token}", None, False),
                (f"password={placeholder}", "app/main.py", False),
                (f"password={token[0] * len(token)}", ".env", False),
                (f"password={token}", "tests/test_main.py", False),
            ]
        )
        snippets.append(
            (doc_id, f"{prose(rng, 9)} {line} {prose(rng, 9)}", path, is_secret)
        )
    return spark.createDataFrame(
        snippets, "doc_id long, text string, path string, is_secret boolean"
    )


@pytest.fixture(scope="module")
def findings(spark):
    snippets_df = make_labeled_snippets(spark, seed=0)
    return find_candidates(snippets_df).join(snippets_df, "doc_id")


@pytest.fixture(scope="module")
def forest(findings):
    return train_secret_filter(findings)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'é🚒 authToken = "{TOKEN}";', [(TOKEN, "assignment")]),
        ("my password: s3cr3t!x. Next", [("s3cr3t!x", "assignment")]),
        ("db://me:pa55word@host.invalid", [("pa55word", "url_password")]),
        (f"see {TOKEN}, and {TOKEN}.", [(TOKEN, "long_token")] * 2),
        (
            f"-----BEGIN PRIVATE KEY-----\n{TOKEN}\n{TOKEN}\n-----END",
            [(f"{TOKEN}\n{TOKEN}", "private_key")],
        ),
        ("Internationalization: nothing here, colour=yellow", []),
    ],
)
def test_find_candidate_spans(text, expected):
    assert [
        (text[start:end], kind) for start, end, kind in find_candidate_spans(text)
    ] == expected


def test_extract_features():
    features = dict(
        zip(
            FEATURE_NAMES,
            extract_features(
                "the token is user1234", 13, 21, "long_token", "Tests/a.py"
            ),
            strict=True,
        )
    )
    expected = {
        "length": 8,
        "class_changes": 1 / 7,
        "steps": 3 / 7,
        "dictionary_coverage": 0.5,
        "in_tests": 1,
    }
    assert (
        features.items()
        >= (expected | {"secret_word_before": 0.5, "harmless_word_before": 0}).items()
    )


def test_classifier_filters_false_positives_on_unseen_data(spark, forest):
    snippets_df = make_labeled_snippets(spark, seed=1)
    predictions_df = scan_secrets(snippets_df, forest).join(
        snippets_df.withColumnRenamed("is_secret", "truth"), "doc_id"
    )
    assert predictions_df.where(col("is_secret") == col("truth")).count() >= 0.98 * 600


def test_scan_handles_edge_case_rows(spark, forest):
    long_text = "word " * 300_000
    docs = [(None, f"pwd={TOKEN}")] * 2 + [
        (1, None),
        (2, ""),
        (3, f"{long_text}password={TOKEN}"),
    ]
    schema = "doc_id long, text string, path string, features string"
    docs = spark.createDataFrame([(*doc, None, "x") for doc in docs], schema)
    assert rows(
        scan_secrets(docs, forest), "doc_id", "start", "value", "is_secret"
    ) == [
        *[(None, 4, TOKEN, True)] * 2,
        (3, len(long_text) + 9, TOKEN, True),
    ]
    assert scan_secrets(docs.limit(0), forest).collect() == []


def test_training_requires_both_classes(findings):
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(
            findings.withColumn("is_secret", when(col("is_secret"), True))
        )
