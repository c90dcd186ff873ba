"""Check physical plan properties that affect performance at scale but are not visible in query results."""

import pytest

from moodmill.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, small_dir, configure, capsys):
    """Return a helper that captures a query's physical plan when there is an input split for every core."""
    configure("spark.sql.files.maxPartitionBytes", 256)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(name: str, mode: str = "simple") -> str:
        QUERIES[name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("load_tweet_texts", 0),
        ("balance_branches", 0),
        ("labelled_vectors", 0),
        ("weak_label_job", 0),
        ("model_training_set", 0),
        ("topic_polarity_by_labeller", 1),
        ("approx_score_quantiles", 1),
        ("keyword_label_audit", 1),
        ("normalize_tokens", 1),
        ("hashed_term_counts", 1),
        ("class_word_counts", 1),
        ("fit_polarity_weights", 1),
        ("score_tweet_polarity", 1),
        ("explain_tweet_polarity", 1),
        ("author_topic_attitude", 1),
        ("approx_frequent_words", 1),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs_or_nested_loop_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert plan.count("- Exchange ") == shuffles
    assert not any(
        node in plan
        for node in ("EvalPython", "InPandas", "CartesianProduct", "NestedLoopJoin")
    )


@pytest.mark.parametrize(
    "name",
    [
        "weak_label_job",
        "model_training_set",
        "topic_polarity_by_labeller",
        "approx_score_quantiles",
    ],
)
def test_labelling_scans_tweets_once_without_joins_or_materialization(plan_of, name):
    plan = plan_of(name)
    (scan,) = (line for line in plan.splitlines() if "Scan " in line)
    assert "tweets.parquet" in scan
    assert "Join" not in plan
    assert plan_of(name, "formatted").count("array_distinct") == 1


def test_topic_filter_runs_before_scoring(plan_of):
    plan = plan_of("topic_polarity_by_labeller")
    assert plan.index("array_distinct") < plan.index("Filter isnotnull(array_max")


def test_keyword_and_cutoff_id_predicates_are_pushed_down(plan_of):
    scans = [
        line for line in plan_of("balance_branches").splitlines() if "FileScan" in line
    ]
    assert all("StringContains(text,happy)" in scan for scan in scans)
    assert all(scan.endswith("struct<tweet_id:bigint,text:string>") for scan in scans)
    assert "LessThanOrEqual(tweet_id" in scans[-1]


@pytest.mark.parametrize(
    "name", ["preview_branches", "bucket_top_words", "topic_telling_words"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial")
        for line in plan_of(name).splitlines()
    )


@pytest.mark.parametrize(
    "name", ["malformed_line_report", "load_raw_export", "tokenize_tweets"]
)
def test_each_text_is_parsed_once(plan_of, name):
    assert plan_of(name, "formatted").count("regexp_extract_all") == 1
