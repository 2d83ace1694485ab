"""Test the corpus queries against their reference SQL and on empty tables."""

from functools import partial

import pytest

from sirenlake.llm import queries, query_sql
from sirenlake.session import run_concurrently
from tests.comparison import assert_same_rows, get_physical_plan, run_sql

SQL_DEFINITIONS = {
    queries.url_verdicts: query_sql.URL_VERDICTS,
    queries.nearest_vectors: query_sql.NEAREST_VECTORS,
    queries.duplicate_embeddings: query_sql.DUPLICATE_EMBEDDINGS,
    queries.duplicate_documents: query_sql.DUPLICATE_DOCUMENTS,
    queries.cleaned_lines: query_sql.CLEANED_LINES,
}


@pytest.mark.parametrize("query", SQL_DEFINITIONS)
def test_query_matches_reference_sql(
    spark, sample_tables, odd_corpus, empty_corpus, query
):
    def run_and_compare(data_dir: str):
        result_df = query(spark, data_dir)
        assert_same_rows(result_df, run_sql(data_dir, SQL_DEFINITIONS[query]))
        return result_df

    data_dirs = sample_tables, odd_corpus, empty_corpus
    for result_df in run_concurrently(
        spark, *(partial(run_and_compare, data_dir) for data_dir in data_dirs)
    ):
        assert not any(
            operator in get_physical_plan(result_df)
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.document_licenses,
        queries.packed_pieces,
        queries.toxicity_scores,
    ],
)
def test_query_without_reference_sql_covers_every_document(
    spark, odd_corpus, empty_corpus, query
):
    assert query(spark, empty_corpus).collect() == []
    doc_ids_df = query(spark, odd_corpus).select("doc_id").distinct()
    assert_same_rows(doc_ids_df, run_sql(odd_corpus, "SELECT doc_id FROM documents"))


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.document_licenses])
def test_query_plan_has_no_python_udfs(spark, sample_tables, query):
    assert not any(
        operator in get_physical_plan(query(spark, sample_tables))
        for operator in ("Python", "Pandas", "Arrow")
    )
