"""Run one corpus job on a folder of tables and write its result as Parquet."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from haulmail.llm import queries
from haulmail.session import build_session

_JOBS = (
    queries.document_shards,
    queries.personal_data_spans,
    queries.predicted_languages,
    queries.piece_encodings,
    queries.benchmark_contamination,
    queries.document_token_counts,
    queries.quality_scores,
    queries.language_model_scores,
    queries.nearest_embeddings,
    queries.near_duplicate_components,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: ``sys.argv[1:]``) and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m haulmail.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in _JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--source", required=True, help="folder of <name>.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("haulmail").setLevel(logging.INFO)
    args.job(build_session(args.master), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
