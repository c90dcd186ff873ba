"""Run a built-in corpus query on a data directory and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from moodmill.llm import queries
from moodmill.sources.files import require_paths_absent

QUERIES = (
    queries.page_main_text,
    queries.toxicity_scores,
    queries.licence_scan,
    queries.exact_dedup,
    queries.jaccard_groups,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m moodmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(
        f"moodmill {args.query.__name__}"
    ).getOrCreate()
    require_paths_absent(spark, args.output)
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
