"""Check that every query with a reference SQL statement returns exactly the same result as that statement."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from moodmill.catalog import all_queries
from moodmill.operators.lookup import BROADCAST_BYTES_SETTING
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, SQL_STATEMENTS[name])


@pytest.mark.parametrize(
    "name",
    [
        "score_tweet_polarity",
        "weak_label_job",
        "model_training_set",
        "topic_polarity_by_labeller",
        "explain_tweet_polarity",
        "labeller_cross_validation",
        "labeller_min_count_sweep",
    ],
)
def test_query_matches_reference_sql_when_weights_exceed_broadcast_threshold(
    spark, configure, sample_dir, name
):
    configure(BROADCAST_BYTES_SETTING, 2000)
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, SQL_STATEMENTS[name]
    )
