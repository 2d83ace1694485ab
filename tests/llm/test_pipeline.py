"""End-to-end tests for the corpus pipeline on synthetic documents with injected data quality issues."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from sirenlake.llm.tables import DOCUMENTS
from sirenlake.session import materialize
from sirenlake.sources.inputs import read_input
from tests.llm.made_up import EDGE_CASE_TEXTS, apply_random_edits, prose, write_corpus


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    article = "\n".join(prose(rng, 50) for _ in range(8))
    clean_ids = range(400)
    toxic_ids = range(400, 460)
    duplicate_ids = range(460, 480)
    texts = [prose(rng, 40) for _ in clean_ids] + [
        f"{prose(rng, 40)} you zorblax" for _ in toxic_ids
    ]
    texts += [apply_random_edits(rng, article, n % 2) for n in duplicate_ids]
    documents = [
        {
            "doc_id": n,
            "text": text + "\nHome | Contact" * (n in clean_ids),
            "source": "hot" if n < 300 else str(n % 10),
        }
        for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n, "toxic": int(n in toxic_ids)} for n in range(0, 460, 2)]
    data_dir = write_corpus(tmp_path, documents=documents, labels=labels)
    chunks_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_outputs = [
        pq.read_table(tmp_path / "out" / name).to_pydict()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(output) == list(DOCUMENTS.columns) for output in stage_outputs)
    non_toxic, stripped, deduped, mixed = stage_outputs
    assert sorted(non_toxic["doc_id"]) == [*clean_ids, *duplicate_ids]
    assert dict(zip(stripped["doc_id"], stripped["text"])) == {
        n: texts[n] for n in (*clean_ids, *duplicate_ids)
    }
    assert sorted(deduped["doc_id"]) == [*clean_ids, duplicate_ids[0]]
    counts_by_is_hot = Counter(source == "hot" for source in mixed["source"])
    assert (
        counts_by_is_hot[False] == 101
        and counts_by_is_hot[True] < 150
        and mixed["source"][:17].count("hot") >= 16
    )
    assert sorted(row.doc_id for row in chunks_df.collect()) == sorted(mixed["doc_id"])


def test_keeps_one_intact_copy_of_short_text_and_edited_article(spark):
    rng = random.Random(0)
    short_text = prose(rng, 12)
    article = "\n".join(prose(rng, 60) for _ in range(6))
    unique_texts = [prose(rng, 40) for _ in range(5)]
    texts = [
        short_text,
        article,
        *unique_texts,
        *[short_text, article] * 5,
        *(apply_random_edits(rng, article, 6) for _ in range(4)),
    ]
    docs = [
        (n, text + "\nHome | Contact" * (n % 4 < 3), "en", str(n), len(text))
        for n, text in enumerate(texts)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, spark.createDataFrame(docs, list(DOCUMENTS.columns)), ""
    )
    deduped_df = corpus_pipeline.drop_copies(spark, materialize(stripped_df), "")
    assert dict(deduped_df.select("doc_id", "text").collect()) == dict(
        enumerate([short_text, article, *unique_texts])
    )


def test_every_stage_handles_edge_case_rows_and_column_collisions(spark, tmp_path):
    documents = [
        {"doc_id": n, "text": text}
        for n, text in enumerate([*EDGE_CASE_TEXTS[:4], "long " * 50_000])
    ]
    data_dir = write_corpus(
        tmp_path, documents=[*documents, *documents, {"text": "nameless"}]
    )
    docs_df = read_input(spark, data_dir, DOCUMENTS)
    colliding_columns = dict.fromkeys(
        ["row", "score", "n_removed", "kept", "selected", "position", "length"],
        lit("x"),
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(
            stage(spark, docs_df.withColumns(colliding_columns), data_dir)
        )
    assert dict(docs_df.groupBy("doc_id").count().collect()) == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 25,
    }


def test_empty_corpus_produces_no_chunks(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
