"""Run a corpus report on a directory of tables and write the result to a new Parquet table."""

import argparse
from collections.abc import Sequence

from deedmill.llm import queries
from deedmill.session import build_session
from deedmill.sources.tables import ParquetTable
from deedmill.workspace import scratch_scope

REPORTS = (
    queries.packed_pieces,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.quality_scores,
    queries.benchmark_contamination,
    queries.perplexity_verdicts,
    queries.document_licenses,
    queries.document_shards,
    queries.repeated_passages,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports_by_name = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="deedmill.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {report.__doc__}" for name, report in reports_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=reports_by_name, metavar="REPORT")
    parser.add_argument("--data", required=True, metavar="FOLDER")
    parser.add_argument("--out", required=True, metavar="FOLDER")
    options = parser.parse_args(argv)
    spark = build_session(f"deedmill {options.report}")
    with scratch_scope():
        ParquetTable(options.out).write(
            reports_by_name[options.report](spark, options.data), "create"
        )


if __name__ == "__main__":
    main()
