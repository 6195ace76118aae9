"""Command line: publish the report files, or run one named query.

    python -m langpulse publish --input TABLES --output OUT [--sources commits,questions,jobs] [--scope FILE]
    python -m langpulse query NAME --input TABLES --output OUT [--format parquet|csv]
    python -m langpulse lines-to-wide --input DAY_LINES --output OUT
    python -m langpulse report-to-json --input REPORT_CSV --output OUT
    python -m langpulse import-reports --input REPORTS --output OUT [--suffix _wide]
    python -m langpulse stream SOURCE --landing DIR --tables TABLES --report OUT --checkpoint DIR
    python -m langpulse live SOURCE --landing DIR --tables TABLES --store STORE
    python -m langpulse live-reports --input STORE --output OUT

``lines-to-wide`` reads a folder of ``(('MM/dd/yyyy', 'language'), n)`` count
lines and writes the wide day report as one CSV file in date order.
``report-to-json`` reads a wide report CSV and writes it as one JSON array of
records, in file order, with the languages under their own names.
``import-reports`` reads wide reports back from ``REPORTS/<source>/<dimension>``,
in any of their layouts, into one long table ``OUT/reports``; lines that can't be
read go to ``OUT/unreadable`` with their file.
``stream`` processes the raw table files that have arrived in ``--landing``
since the last run (or, with ``--continuous``, keeps running) and upserts the
per-day counts into ``--report``; rerun it with the same ``--checkpoint`` to
resume.  ``live`` does the same for all of a source's reports, and
``live-reports`` writes the fifteen reports of a store as they stand now.

``publish`` runs each source's pipeline once, writes its counted mentions
(one row per day, zone and language) under ``OUT/<source>/mention_counts``
and derives every report from that compact table:

* ``OUT/<source>/<dimension>_lines``: ``((bucket, 'language'), n)`` text part files;
* ``OUT/<source>/<dimension>_wide``: the wide report as one CSV file in report order;
* ``OUT/questions/clean_day_wide``: the question day report with whole tags instead of parts of tags;
* ``OUT/jobs/{pie,month,timezone}_json``: job reports as JSON record arrays;
* ``OUT/extracts/*``: the commit, repository, question and member extracts as CSV.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from langpulse import rules
from langpulse.operators import conversions, extracts, mentions, reports, technologies, wide
from langpulse.plans import queries
from langpulse.scope import STUDY, Scope, read_scope
from langpulse.session import build_session
from langpulse.sources import readers, report_files, sinks
from langpulse.sources.tables import Tables
from langpulse.streaming import day_counts, live_reports

LINE_BUCKETS = {
    # dimension: (long report builder, bucket column, quoted, bucket text)
    "total": None,
    "day": (reports.by_day, "event_date", True, lambda: F.date_format("event_date", "MM/dd/yyyy")),
    "month": (reports.by_month, "month", False, None),
    "weekday": (reports.by_weekday, "weekday", False, None),
    "timezone": (reports.by_timezone, "timezone", True, None),
}
WIDE_BUILDERS = {"commits": wide.commit_wide, "questions": wide.question_wide, "jobs": wide.job_wide}
JOB_JSON = {"pie": "total", "month": "month", "timezone": "timezone"}


def wide_order(source: str, dimension: str) -> tuple:
    """Sort keys of a wide report's rows, as each source lays them out."""
    if dimension == "day":
        return ("date",)
    if dimension == "month":
        return (F.asc_nulls_last("month"),)
    if dimension == "weekday":
        if source == "questions":
            return (wide.position_in("day_name", rules.WEEKDAY_NAMES),)
        return ("weekday",)
    if dimension == "timezone":
        if source == "commits":
            return (wide.position_in("timezone", rules.ZONE_ORDER),)
        if source == "questions":
            return (wide.position_in("timezone", wide.QUESTION_ZONE_ROWS),)
        return ("timezone",)
    return ()


def _save(df: DataFrame, path: str) -> DataFrame:
    """Write a compact intermediate and continue from the written copy (cuts lineage)."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, tables: str, out: str, sources=rules.SOURCES, scope: Scope = STUDY) -> None:
    """Write the reports and extracts of the given sources; only their tables are read.

    Wide reports have a column for each language of the scope.
    """
    if unknown := set(sources) - set(rules.SOURCES):
        raise ValueError(f"unknown sources: {', '.join(sorted(unknown))}")
    t = Tables(spark, tables)
    for source in sources:
        base = f"{out}/{source}"
        buckets = None
        if source == "jobs":
            buckets = _save(mentions.scoped_advert_buckets(t, scope), f"{base}/advert_bucket_counts")
            found = mentions.bucket_mention_counts(buckets, scope.languages)
        else:
            found = mentions.scoped_counts(t, source, scope)
        counts = _save(found, f"{base}/mention_counts")
        wide_input = counts if buckets is None else buckets
        for dimension in reports.DIMENSIONS:
            spec = LINE_BUCKETS[dimension]
            if spec is not None:
                build, bucket, quoted, text = spec
                sinks.write_tuple_text(build(counts), f"{base}/{dimension}_lines", bucket, quoted,
                                       text() if text else None)
            report = WIDE_BUILDERS[source](wide_input, dimension, scope)
            sinks.write_report_csv(report, f"{base}/{dimension}_wide", wide_order(source, dimension))
        if source == "questions":
            clean = technologies.question_tag_hits_clean_by_day(t.questions, t.qa_users, scope)
            report = reports.pivot_report(clean.withColumnRenamed("event_date", "date"), "date", scope.languages)
            sinks.write_report_csv(report, f"{base}/clean_day_wide", ("date",))
        if source == "jobs":
            for name, dimension in JOB_JSON.items():
                report = wide.job_wide(wide_input, dimension, scope)
                order = wide_order(source, dimension) or (F.lit(0),)
                # A report has one row per axis point, so numbering it in one task is bounded.
                position = F.row_number().over(Window.orderBy(*order)) - 1
                records = report.select(position.cast("int").alias("position"),
                                        sinks.json_record(report.columns).alias("record"))
                sinks.write_json_records(records, f"{base}/{name}_json")
    ex = f"{out}/extracts"
    if "commits" in sources:
        sinks.write_csv(extracts.commit_extract(t.commit_log, scope.start, scope.end), f"{ex}/commit_extract")
        sinks.write_csv(extracts.repo_language_extract(t.repo_languages), f"{ex}/repo_languages")
        sinks.write_csv(extracts.combine_repo_languages(t.repo_languages), f"{ex}/repos")
    if "questions" in sources:
        sinks.write_csv(extracts.question_extract(t.questions, scope.start, scope.end), f"{ex}/questions")
        sinks.write_csv(extracts.user_extract(t.qa_users), f"{ex}/users")


def run_query(spark: SparkSession, name: str, tables: str, out: str, fmt: str) -> None:
    df = getattr(queries, name)(spark, tables)
    if fmt == "csv":
        sinks.write_csv(df, out)
    else:
        df.write.parquet(out)


def lines_to_wide(spark: SparkSession, lines: str, out: str) -> None:
    wide_day = conversions.day_report_from_lines(readers.read_tuple_text(spark, lines))
    sinks.write_report_csv(wide_day, out, ("date",))


def report_to_json(spark: SparkSession, report_csv: str, out: str) -> None:
    records = conversions.report_json_records(readers.read_report_csv(spark, report_csv), "report")
    sinks.write_json_records(records.select("position", "record"), out)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="langpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("publish", help="write every report of the given sources")
    p.add_argument("--input", required=True, help="folder of raw tables (<name>.parquet)")
    p.add_argument("--output", required=True)
    p.add_argument("--sources", default=",".join(rules.SOURCES))
    p.add_argument("--scope", help="JSON file with another period, languages and places")
    p.add_argument("--master", default=None)
    r = sub.add_parser("query", help="run one named query and write its result")
    r.add_argument("name")
    r.add_argument("--input", required=True)
    r.add_argument("--output", required=True)
    r.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    r.add_argument("--master", default=None)
    for name, text in (("lines-to-wide", "count lines to the wide day report CSV"),
                       ("report-to-json", "a wide report CSV to a JSON array of records"),
                       ("stream-report", "the current counts of a report that a stream keeps"),
                       ("live-reports", "the current fifteen reports of a store that streams keep")):
        c = sub.add_parser(name, help=text)
        c.add_argument("--input", required=True)
        c.add_argument("--output", required=True)
        c.add_argument("--master", default=None)
    i = sub.add_parser("import-reports", help="published wide reports to one long table")
    i.add_argument("--input", required=True, help="folder of <source>/<dimension> report files")
    i.add_argument("--suffix", default="", help="what follows the dimension in their names; publish writes _wide")
    i.add_argument("--output", required=True)
    i.add_argument("--master", default=None)
    st = sub.add_parser("stream", help="keep a source's per-day counts current from arriving files")
    st.add_argument("source", choices=rules.SOURCES)
    st.add_argument("--landing", required=True, help="folder the raw table's Parquet files arrive in")
    st.add_argument("--tables", required=True, help="folder of the static lookup tables")
    st.add_argument("--report", required=True)
    st.add_argument("--checkpoint", required=True)
    st.add_argument("--files-per-batch", type=int, default=100)
    st.add_argument("--continuous", action="store_true")
    st.add_argument("--master", default=None)
    li = sub.add_parser("live", help="keep all of a source's reports current from arriving files")
    li.add_argument("source", choices=rules.SOURCES)
    li.add_argument("--landing", required=True, help="folder the raw table's Parquet files arrive in")
    li.add_argument("--tables", required=True, help="folder of the static lookup tables")
    li.add_argument("--store", required=True, help="folder of the counts and checkpoints of all sources")
    li.add_argument("--files-per-batch", type=int, default=100)
    li.add_argument("--continuous", action="store_true")
    li.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "publish":
        publish(spark, args.input, args.output, [s for s in args.sources.split(",") if s],
                read_scope(args.scope) if args.scope else STUDY)
    elif args.command == "lines-to-wide":
        lines_to_wide(spark, args.input, args.output)
    elif args.command == "report-to-json":
        report_to_json(spark, args.input, args.output)
    elif args.command == "import-reports":
        report_files.import_reports(spark, report_files.report_paths(args.input, args.suffix),
                                    f"{args.output}/unreadable").write.parquet(f"{args.output}/reports")
    elif args.command == "stream-report":
        sinks.write_csv(day_counts.read_day_counts(spark, args.input), args.output)
    elif args.command == "live-reports":
        sinks.write_csv(live_reports.read_reports(spark, args.input), args.output)
    elif args.command == "live":
        live_reports.start_source(spark, args.source, args.landing, args.tables, args.store, args.files_per_batch,
                                  available_now=not args.continuous).awaitTermination()
    elif args.command == "stream":
        query = day_counts.start_day_counts(
            spark, args.source, args.landing, args.tables, args.report, args.checkpoint,
            f"{args.checkpoint.rstrip('/')}/lookups", args.files_per_batch,
            available_now=not args.continuous)
        query.awaitTermination()
    else:
        if not hasattr(queries, args.name) or args.name.startswith("_"):
            parser.error(f"unknown query {args.name!r}")
        run_query(spark, args.name, args.input, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
