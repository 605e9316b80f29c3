"""Count and analyse drink mentions in social posts."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siptally.jobs import intake, reports, study, upkeep
from siptally.lexicon import PROFILES, Lexicon, bilingual_lexicon, multilingual_lexicon
from siptally.lexicon.builtin import builtin_language_names
from siptally.operators.archive_quality import audit_files, profile_fields
from siptally.plans import catalog
from siptally.session import build_session
from siptally.sources.archive import check_month, read_log_lines, stream_posts
from siptally.sources.cubes import stream_cube_rows
from siptally.sources.stored import write_table
from siptally.sources.tables import SCHEMAS, stream_table
from siptally.streaming.authors import AudienceGrowth, DrinkSessions
from siptally.streaming.counts import (
    HourlyShare,
    LanguageReport,
    MentionCube,
    SlidingTopTerms,
)
from siptally.streaming.posts import DeletedMentions, MentionFeed

Arguments = argparse.Namespace

_BUILT_IN_LEXICONS = {
    "multilingual": multilingual_lexicon,
    "bilingual": bilingual_lexicon,
}
_BUILT_IN_NAMES = "built-in"

_POST_STREAMS = {
    "hourly-share": HourlyShare,
    "top-terms": SlidingTopTerms,
    "mention-feed": MentionFeed,
    "sessions": DrinkSessions,
    "audience-growth": AudienceGrowth,
}

_OPTIONS = {
    "--archive": {
        "required": True,
        "help": "folder of statuses.log.YYYY-MM-DD.gz files",
    },
    "--cubes": {"required": True, "nargs": "+", "help": "folders of CSV cube files"},
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--first-day": {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "--inbox": {"required": True, "help": "folder in which CSV cube files arrive"},
    "--infer-schema": {
        "action": "store_true",
        "help": "also infer the further JSON fields",
    },
    "--interval": {
        "help": "keep running with this pause, such as '1 minute'; else stop when idle"
    },
    "--language-names": {
        "nargs": "?",
        "const": _BUILT_IN_NAMES,
        "metavar": "TABLE",
        "help": "name the languages in the language report, from a table of lang and lang_name "
        "or else from the built-in list",
    },
    "--last-day": {
        "required": True,
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "--lexicon": {
        "default": "multilingual",
        "help": "multilingual, bilingual, or a Parquet or .csv table of lang, drink_type and term",
    },
    "--load": {
        "required": True,
        "help": "name of this load; a repeated name is skipped",
    },
    "--logs": {"required": True, "help": "JSON-lines file, folder or pattern"},
    "--month": {"required": True, "type": check_month, "metavar": "YYYY-MM"},
    "--months": {
        "required": True,
        "nargs": "+",
        "type": check_month,
        "metavar": "YYYY-MM",
    },
    "--notices": {"required": True, "help": "Parquet deletion notices"},
    "--output": {"required": True, "help": "output folder"},
    "--posts": {"required": True, "help": "Parquet posts"},
    "--profile": {
        "default": "full",
        "choices": list(PROFILES),
        "help": "counting rules",
    },
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its top"
    },
    "--table": {"required": True, "help": "folder of the stored table"},
    "job": {"choices": list(_POST_STREAMS)},
    "name": {
        "choices": list(catalog.QUERIES),
        "metavar": "NAME",
        "help": "see the list command",
    },
}


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return spark.read.csv(path, header=True, escape='"')
    return spark.read.parquet(path)


def _load_lexicon(spark: SparkSession, source: str) -> Lexicon:
    if source in _BUILT_IN_LEXICONS:
        return _BUILT_IN_LEXICONS[source](spark)
    return Lexicon(_read_table(spark, source))


def _load_language_names(spark: SparkSession, source: str | None) -> DataFrame | None:
    if source is None:
        return None
    return (
        builtin_language_names(spark)
        if source == _BUILT_IN_NAMES
        else _read_table(spark, source)
    )


def _read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _show_or_write(df: DataFrame, output_dir: str | None) -> None:
    if output_dir is None:
        df.show(200, truncate=60)
    else:
        write_table(df, output_dir)


def _run_study(spark: SparkSession, args: Arguments) -> None:
    """Build cubes, totals and the language and hour reports from months of logs."""
    lexicon = _load_lexicon(spark, args.lexicon)
    profile = PROFILES[args.profile]
    language_names = _load_language_names(spark, args.language_names)
    report_dir = study.run_study(
        spark,
        args.archive,
        args.months,
        lexicon,
        args.output,
        profile,
        names=language_names,
    )
    print(*(f"{report_dir}/{file_name}" for file_name in reports.ALL_REPORTS), sep="\n")


def _run_cube(spark: SparkSession, args: Arguments) -> None:
    """Aggregate one month of logs into a CSV cube."""
    lexicon = _load_lexicon(spark, args.lexicon)
    profile = PROFILES[args.profile]
    print(
        study.build_month(
            spark, args.archive, args.month, lexicon, args.output, profile
        )
    )


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Build missing or incomplete monthly cubes."""
    lexicon = _load_lexicon(spark, args.lexicon)
    profile = PROFILES[args.profile]
    built_months = study.backfill(
        spark, args.archive, args.months, lexicon, args.output, profile
    )
    print("built:", " ".join(built_months) or "nothing")


def _run_reports(spark: SparkSession, args: Arguments) -> None:
    """Combine CSV cubes into totals and the language and hour reports."""
    cube = study.read_cubes(spark, args.cubes)
    language_names = _load_language_names(spark, args.language_names)
    reports.write_reports(cube, args.output, names=language_names)


def _run_matched_counts(spark: SparkSession, args: Arguments) -> None:
    """Write English and Spanish mention counts for posts with a UTC offset as text lines."""
    lexicon = _load_lexicon(spark, args.lexicon)
    study.write_matched_counts(
        spark, args.logs, lexicon, args.output, args.infer_schema
    )


def _run_audit(spark: SparkSession, args: Arguments) -> None:
    """Count malformed, duplicate and late lines per daily file, and find missing days."""
    # When two lines are identical, the one in the later file counts as the duplicate.
    lines = read_log_lines(spark, args.archive)
    keyed_lines = lines.selectExpr(
        "struct(file_name, line_id) AS line_id", "file_name", "line"
    )
    _show_or_write(
        audit_files(keyed_lines, args.first_day, args.last_day).orderBy("day"),
        args.save,
    )


def _run_fields(spark: SparkSession, args: Arguments) -> None:
    """List the JSON fields of log files with their types, and when each occurs."""
    _show_or_write(
        profile_fields(read_log_lines(spark, args.logs)).orderBy("path", "json_type"),
        args.save,
    )


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest valid posts from log files, partitioned by day, and quarantine invalid lines."""
    intake.ingest_lines(read_log_lines(spark, args.logs), args.output, args.load)


def _run_merge_load(spark: SparkSession, args: Arguments) -> None:
    """Merge a batch of posts into the daily counts table."""
    table = upkeep.daily_count_table(spark, args.table)
    posts = _read_with_schema(spark, args.posts, "posts")
    upkeep.merge_load(table, posts, _load_lexicon(spark, args.lexicon), args.load)


def _run_store_posts(spark: SparkSession, args: Arguments) -> None:
    """Append new posts to the posts table."""
    upkeep.store_posts(
        upkeep.post_table(spark, args.table),
        _read_with_schema(spark, args.posts, "posts"),
    )


def _run_delete_posts(spark: SparkSession, args: Arguments) -> None:
    """Apply deletion notices to the posts table and list the files left to purge."""
    table = upkeep.post_table(spark, args.table)
    upkeep.apply_delete_notices(
        table, _read_with_schema(spark, args.notices, "delete_notices")
    )
    print(*table.unused_files(), sep="\n")


def _run_stream_cube(spark: SparkSession, args: Arguments) -> None:
    """Update a cube incrementally as log files arrive."""
    job = MentionCube(
        spark, args.output, _load_lexicon(spark, args.lexicon), PROFILES[args.profile]
    )
    job.start(
        stream_posts(spark, args.archive), interval=args.interval
    ).awaitTermination()


def _run_stream_report(spark: SparkSession, args: Arguments) -> None:
    """Update the language report as CSV cubes arrive."""
    job = LanguageReport(spark, args.output)
    job.start(
        stream_cube_rows(spark, args.inbox), interval=args.interval
    ).awaitTermination()


def _run_stream_posts(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on incoming Parquet posts."""
    job = _POST_STREAMS[args.job](
        spark, args.output, _load_lexicon(spark, args.lexicon)
    )
    posts = stream_table(spark, args.posts, SCHEMAS["posts"])
    job.start(posts, interval=args.interval).awaitTermination()


def _run_stream_deletions(spark: SparkSession, args: Arguments) -> None:
    """Flag posts that contain mentions and are deleted within a day."""
    job = DeletedMentions(spark, args.output, _load_lexicon(spark, args.lexicon))
    posts = stream_table(spark, args.posts, SCHEMAS["posts"])
    notices = stream_table(spark, args.notices, SCHEMAS["delete_notices"])
    job.start(posts, notices, interval=args.interval).awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a folder of tables."""
    _show_or_write(catalog.QUERIES[args.name](spark, args.data), args.save)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand stores its handler as ``run``."""
    parser = argparse.ArgumentParser(prog="siptally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str, **defaults: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, **defaults)

    count_options = ("--output", "--lexicon", "--profile")
    stream_options = ("--output", "--lexicon", "--interval")
    add_command(
        "study", _run_study, "--archive", "--months", *count_options, "--language-names"
    )
    add_command("cube", _run_cube, "--archive", "--month", *count_options)
    add_command("backfill", _run_backfill, "--archive", "--months", *count_options)
    add_command("reports", _run_reports, "--cubes", "--output", "--language-names")
    match_options = ("--logs", "--output", "--lexicon", "--infer-schema")
    add_command(
        "matched-counts", _run_matched_counts, *match_options, lexicon="bilingual"
    )
    add_command("audit", _run_audit, "--archive", "--first-day", "--last-day", "--save")
    add_command("fields", _run_fields, "--logs", "--save")
    add_command("ingest", _run_ingest, "--logs", "--load", "--output")
    add_command(
        "merge-load", _run_merge_load, "--posts", "--load", "--table", "--lexicon"
    )
    add_command("store-posts", _run_store_posts, "--posts", "--table")
    add_command("delete-posts", _run_delete_posts, "--notices", "--table")
    add_command(
        "stream-cube", _run_stream_cube, "--archive", *stream_options, "--profile"
    )
    add_command(
        "stream-report", _run_stream_report, "--inbox", "--output", "--interval"
    )
    add_command("stream-posts", _run_stream_posts, "job", "--posts", *stream_options)
    add_command(
        "stream-deletions",
        _run_stream_deletions,
        "--posts",
        "--notices",
        *stream_options,
    )
    add_command("query", _run_query, "name", "--data", "--save")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    if args.command == "list":
        for name in catalog.QUERIES:
            print(f"{name:34}{catalog.get_query_summary(name)}")
        return
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"siptally: {error}\n")
