"""Run one corpus operator, with production settings, on a folder of tables."""

import argparse
from collections.abc import Sequence

from cohortflow.llm import queries
from cohortflow.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.shard_documents,
        queries.filter_urls,
        queries.pack_documents,
        queries.link_near_copies,
        queries.remove_repeated_passages,
        queries.archive_pages,
        queries.pseudonymize_documents,
        queries.judge_quality,
        queries.ablate_quality_rules,
        queries.find_contamination,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m cohortflow.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
