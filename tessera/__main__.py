"""Command-line entry point for the whole jobs: ``python -m tessera JOB ARGS``.

Each job takes its input and output paths as arguments, builds its plan on
the active Spark session (configured by ``spark-submit`` or the environment)
and raises on any failing stage, so the process exits non-zero.

Examples::

    python -m tessera minute-bars OUT --cells TAS
    python -m tessera price-deltas OUT --cells TAS --start-row MSFT
    python -m tessera citation-counts 'citations/*.txt' OUT
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tessera.plans import citations, maintenance, markets
from tessera.sources.text import read_lines_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("minute-bars", help="cell table -> 'ric|bar_s<TAB>o,h,l,c,v,n' lines (replaces output)")
    s.add_argument("out")
    s.add_argument("--cells", default="TAS", help="cell table name or Parquet path")
    s.add_argument("--width", type=int, default=60, help="bar width in seconds")
    s.add_argument("--sep", default="\t")

    s = sub.add_parser("price-deltas", help="cell table -> 'row_key<TAB>delta' lines (replaces output)")
    s.add_argument("out")
    s.add_argument("--cells", default="TAS")
    s.add_argument("--start-row", default="MSFT")
    s.add_argument("--tz", default="UTC")

    s = sub.add_parser("clean-trades", help="split trades into clean and quarantined tables")
    s.add_argument("cells")
    s.add_argument("out")

    for name, text in (
        ("inverted-index", "citation text -> 'cited<TAB>citing_list' lines"),
        ("citation-counts", "citation text -> 'cited<TAB>n_citations' lines"),
        ("citation-histogram", "citation text -> 'n_citations<TAB>n_items' lines"),
        ("citation-ranking", "citation text -> 'cited<TAB>n_citations' lines in rank order"),
        ("sort-by-key", "citation text -> counts in one file, ascending cited"),
        ("rank-counts", "'key<TAB>count' part files -> lines by count descending"),
        ("word-totals", "'words<TAB>count' part files -> 'word<TAB>total' lines"),
    ):
        s = sub.add_parser(name, help=text + " (refuses an existing output)")
        s.add_argument("inputs")
        s.add_argument("out")

    s = sub.add_parser("compact-cells", help="publish the newest version of every cell as a new table version")
    s.add_argument("source")
    s.add_argument("target")

    s = sub.add_parser("merge-late-cells", help="publish stored cells upserted with a late batch")
    s.add_argument("stored")
    s.add_argument("batch")
    s.add_argument("target")

    s = sub.add_parser("upsert-minute-bars", help="rebuild the stored minute bars touched by a late batch")
    s.add_argument("cells")
    s.add_argument("bars")
    s.add_argument("batch")

    s = sub.add_parser("validate-cells", help="split cells into clean and quarantined tables")
    s.add_argument("source")
    s.add_argument("clean")
    s.add_argument("quarantine")

    s = sub.add_parser("validate-citation-lines", help="split a lines table into typed edges and quarantined lines")
    s.add_argument("lines", help="Parquet table of (file, byte_offset, line)")
    s.add_argument("edges")
    s.add_argument("quarantine")

    s = sub.add_parser("incremental-citation-counts", help="fold a batch of citation files into stored counts")
    s.add_argument("lines", help="Parquet table of (file, byte_offset, line)")
    s.add_argument("state")
    s.add_argument("files", nargs="+", help="file names of this batch")
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    job = args.job
    if job == "minute-bars":
        markets.minute_bars_job(spark, args.cells, args.out, args.width, args.sep)
    elif job == "price-deltas":
        markets.price_deltas_job(spark, args.cells, args.out, args.start_row, args.tz)
    elif job == "inverted-index":
        citations.inverted_index_job(spark, args.inputs, args.out)
    elif job == "citation-counts":
        citations.citation_counts_job(spark, args.inputs, args.out)
    elif job == "citation-histogram":
        citations.citation_histogram_job(spark, args.inputs, args.out)
    elif job == "citation-ranking":
        citations.citation_ranking_job(spark, args.inputs, args.out)
    elif job == "sort-by-key":
        citations.sort_by_key_job(spark, args.inputs, args.out)
    elif job == "rank-counts":
        citations.rank_counts_job(spark, args.inputs, args.out)
    elif job == "word-totals":
        citations.word_totals_job(spark, args.inputs, args.out)
    elif job == "clean-trades":
        for row in markets.clean_trades_job(spark, args.cells, args.out).orderBy("reason").collect():
            print(f"{row.reason}\t{row.n_trades}")
    elif job == "compact-cells":
        maintenance.compact_cells_job(spark, args.source, args.target)
    elif job == "merge-late-cells":
        maintenance.merge_late_cells_job(spark, args.stored, args.batch, args.target)
    elif job == "upsert-minute-bars":
        maintenance.upsert_minute_bars_job(spark, args.cells, args.bars, args.batch)
    elif job == "validate-cells":
        report = maintenance.validate_cells_job(spark, args.source, args.clean, args.quarantine)
        for row in report.orderBy("reason").collect():
            print(f"{row.reason}\t{row.n_rows}")
    elif job == "validate-citation-lines":
        lines = read_lines_table(spark, args.lines)
        report = maintenance.validate_citation_lines_job(spark, lines, args.edges, args.quarantine)
        for row in report.orderBy("reason").collect():
            print(f"{row.reason}\t{row.n_rows}")
    elif job == "incremental-citation-counts":
        lines = read_lines_table(spark, args.lines)
        maintenance.incremental_citation_counts_job(spark, lines, args.files, args.state)


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
