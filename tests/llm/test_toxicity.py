"""Tests for the toxicity classifier: held-out accuracy and label leakage. The insults are synthetic."""

import random

import pytest

from sirenlake.llm.queries import toxicity_scores
from sirenlake.llm.tables import LABELS
from sirenlake.llm.toxicity import train_toxicity
from sirenlake.sources.inputs import read_input
from tests.comparison import rows, run_sql
from tests.llm.made_up import prose, write_corpus


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    docs = [
        (
            doc_id,
            prose(rng, 30) + " you zorblax" * (doc_id % 4 == 0),
            int(doc_id % 4 == 0),
        )
        for doc_id in range(200)
    ]
    edge_cases = [
        (200, None, 0),
        (None, "zorblax", 0),
        (201, "zorblax", None),
        docs[0],
        docs[1],
    ]
    return spark.createDataFrame(
        docs + edge_cases, "doc_id long, text string, toxic int"
    )


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_tables):
    labels_df = read_input(spark, large_tables, LABELS)
    scored_df = (
        toxicity_scores(spark, large_tables).where("held_out").join(labels_df, "doc_id")
    )
    confusion = {
        row[:2]: row[2]
        for row in scored_df.groupBy("toxic", "predicted").count().collect()
    }
    assert confusion[1, 1] / (confusion[1, 1] + confusion.get((1, 0), 0)) > 0.88
    assert confusion[1, 1] / (confusion[1, 1] + confusion.get((0, 1), 0)) > 0.95


def test_held_out_labels_do_not_affect_scores(spark, sample_tables, tmp_path):
    before = rows(toxicity_scores(spark, sample_tables))
    held_out_ids = {doc_id for doc_id, is_held_out, *_ in before if is_held_out}
    labels = run_sql(sample_tables, "FROM labels").to_pylist()
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    documents = run_sql(sample_tables, "SELECT doc_id, text FROM documents").to_pylist()
    after = rows(
        toxicity_scores(
            spark, write_corpus(tmp_path, documents=documents, labels=flipped_labels)
        )
    )
    assert [row[2] for row in after] == pytest.approx(
        [row[2] for row in before], abs=1e-4
    )


def test_scores_untruncated_texts_and_edge_case_rows(spark, training):
    long_text = prose(random.Random(1), 60_000)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} You, ZORBLAX!",
        "you zor",
        "blax",
        "you zor",
    ]
    docs_df = spark.createDataFrame(
        [(i, text, "x") for i, text in enumerate(texts)],
        "row int, text string, score string",
    )
    scored_df = train_toxicity(training, training).score(docs_df.coalesce(1))
    assert scored_df.columns == ["row", "text", "score", "predicted"]
    _, _, scores, predicted = zip(*rows(scored_df))
    assert predicted[:4] == (0, 0, 0, 1) and all(0 < score < 1 for score in scores)
    assert scores[0] == scores[1] and scores[4] == scores[6]


def test_training_sample_is_capped_and_single_class_scores_the_prior(training):
    model = train_toxicity(training.distinct(), training.where("toxic = 0"), max_rows=7)
    assert model.score(training).first().score == pytest.approx(0.1)
