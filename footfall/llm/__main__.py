"""Command-line interface for the corpus queries. Cluster settings come from spark-submit."""

import argparse
import inspect
from collections.abc import Sequence

from footfall.llm import queries
from footfall.runtime.session import build_session

QUERIES = (
    queries.toxicity_grades,
    queries.quality_scores,
    queries.personal_data,
    queries.exact_copies,
    queries.near_copies,
    queries.source_mix,
    queries.token_totals,
    queries.packed_sequences,
    queries.token_file_index,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="footfall.llm", description="Prepare a text corpus for training, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--input", dest="data_dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new Parquet folder for the result"
        )
        if "output_dir" in inspect.signature(query).parameters:
            subparser.add_argument(
                "--keep",
                dest="output_dir",
                help="where to keep the token files or the rollup",
            )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("save")
    query(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
