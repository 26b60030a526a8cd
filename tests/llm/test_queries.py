"""Test the predefined corpus queries against their reference SQL and on empty tables."""

import pickle
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from flightmart.llm import queries
from flightmart.llm.odd_sketches import ShingleSimilarity
from flightmart.llm.quality_rules import measure
from flightmart.llm.quotations import parse_message
from flightmart.llm.repeated_spans import SpanRule
from tests.llm.corpora import run_statement, write_corpus
from tests.support import assert_same_rows

SQL_NAMES_BY_QUERY = {
    queries.boilerplate_digests: "boilerplate_digests",
    queries.near_duplicates: "near_duplicates",
    queries.license_findings: "license_names",
    queries.rule_verdicts: "base_measurements",
    queries.nearest_vectors: "nearest_vectors",
}
QUERIES_WITHOUT_SQL = [
    queries.documents_without_repeats,
    queries.mixed_documents,
    queries.quality_rule_ablations,
    queries.quality_scores,
    queries.token_digests,
]


@pytest.mark.parametrize("query", SQL_NAMES_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus, query):
    actual = query(spark, corpus).toArrow()
    expected = run_statement(corpus, SQL_NAMES_BY_QUERY[query])
    leading_fields = list(actual.schema)[: expected.num_columns]
    assert [(field.name, field.type) for field in leading_fields] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("query", [*SQL_NAMES_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_executor_functions_run_without_flightmart_installed(tmp_path):
    pickled_functions = cloudpickle.dumps(
        [ShingleSimilarity().fingerprint, SpanRule().hash_spans, parse_message, measure]
    )
    script = "import pickle, sys; sys.modules['flightmart'] = None; [f(b'a b') for f in pickle.load(sys.stdin.buffer)]"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
    )
    assert len(pickle.loads(pickled_functions)) == 4
