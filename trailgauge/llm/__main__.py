"""Run a predefined corpus query: ``python -m trailgauge.llm QUERY DATA OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from trailgauge.llm import queries
from trailgauge.session import get_session
from trailgauge.storage.files import require_absent
from trailgauge.storage.tables import publish_table

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_scores,
        queries.simhash_groups,
        queries.language_model_scores,
        queries.deduplicated_lines,
        queries.mixture_shards,
        queries.archived_captures,
        queries.url_verdicts,
        queries.token_digests,
        queries.embedding_neighbours,
        queries.benchmark_contamination,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="trailgauge.llm",
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("data", help="folder of Parquet tables")
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args(argv)
    spark = get_session(f"trailgauge {args.query}")
    require_absent(spark, args.output)
    publish_table(QUERIES[args.query](spark, args.data), args.output)


if __name__ == "__main__":
    main()
