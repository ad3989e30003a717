"""The command line: one subcommand per job. Run it with ``python -m starsift`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starsift.jobs.batch_analysis import run_batch_analysis, run_validated_analysis
from starsift.jobs.ingest import ingest_dump
from starsift.jobs.learn_lexicon import learn_and_score
from starsift.jobs.merge import ReviewTable
from starsift.jobs.publish import Publisher
from starsift.jobs.publish_in_order import OrderedPublisher
from starsift.jobs.refresh import YearlyRatingTable
from starsift.jobs.refresh_analysis import IncrementalAnalysis
from starsift.jobs.reports import analyse_and_report, write_reports
from starsift.jobs.resample import SIZES_MB, resample_dump
from starsift.operators.keywords import StopWords
from starsift.operators.sentiment import Lexicon
from starsift.schemas import REVIEW_SCHEMA
from starsift.session import build_session
from starsift.sources.exports import write_exports
from starsift.sources.json_lines import read_numbered_lines, read_reviews
from starsift.sources.receivers import create_arrival_log, create_folder_receiver
from starsift.sources.record_streams import read_connector, read_records
from starsift.sources.result_store import ResultStore
from starsift.sources.word_lists import load_lexicon, load_stop_words
from starsift.streaming.per_batch import review_analysis

Args = argparse.Namespace

_PATH_ARG_HELP = {
    "dump": "file or folder of JSON lines",
    "history": "Parquet table of rated reviews, such as 'ingest' writes",
    "output": "folder for the results; they are replaced",
    "store": "folder of the keyed result store",
    "table": "folder of the table",
    "quarantine": "folder for the lines that are set aside",
    "exports": "folder of CSV exports",
    "records": "folder of stream records",
    "ledger": "folder for the outcomes and the saved progress",
    "checkpoint": "folder for the stream's progress",
}


def analyse(spark: SparkSession, args: Args) -> dict:
    """Run the four batch analyses on a dump."""
    return run_batch_analysis(
        spark, args.dump, args.output, args.store, *_load_word_lists(spark, args)
    ).counts


def validate(spark: SparkSession, args: Args) -> dict:
    """Run the four batch analyses on a dump's well-formed lines, and quarantine the others."""
    return run_validated_analysis(
        spark, args.dump, args.output, *_load_word_lists(spark, args)
    ).counts


def ingest(spark: SparkSession, args: Args) -> dict:
    """Load a dump into a typed review table."""
    audit = ingest_dump(
        read_numbered_lines(spark, args.dump), args.table, args.quarantine
    )
    return {row.status: row.line_count for row in audit.collect()}


def merge(spark: SparkSession, args: Args) -> dict:
    """Merge a dump into a table that keeps the latest version of each review."""
    changes = ReviewTable(spark, args.table).merge_dump(
        read_numbered_lines(spark, args.dump), args.quarantine
    )
    return dict(changes.groupBy("outcome").count().collect())


def refresh(spark: SparkSession, args: Args) -> dict:
    """Add a dump to the stored yearly ratings, unless it was added before."""
    reviews = read_reviews(spark, args.dump, ["business_id", "stars", "date"])
    return {"added": YearlyRatingTable(spark, args.table).add(reviews, args.load)}


def update(spark: SparkSession, args: Args) -> None:
    """Merge a dump into a review table, and bring the four analyses in the store up to date with it."""
    analysis = IncrementalAnalysis(
        spark, args.table, args.store, *_load_word_lists(spark, args)
    )
    analysis.merge_dump(read_numbered_lines(spark, args.dump))


def learn(spark: SparkSession, args: Args) -> dict:
    """Learn a lexicon from rated reviews, score a dump with it, and compare it with the given or default one."""
    history = spark.read.schema(REVIEW_SCHEMA).parquet(args.history)
    dump = read_reviews(spark, args.dump, ["business_id", "stars", "text"])
    return learn_and_score(
        history, dump, args.output, *_load_word_lists(spark, args)
    ).correlations


def resample(spark: SparkSession, args: Args) -> dict:
    """Draw dumps of set sizes from a dump."""
    budgets = {f"{size}MB": size * 1024 * 1024 for size in args.sizes_mb}
    return resample_dump(
        read_numbered_lines(spark, args.dump), args.output, budgets, args.seed
    ).written


def publish(spark: SparkSession, args: Args) -> dict:
    """Publish a dump to a folder of stream records, resuming an interrupted run."""
    publisher = Publisher(
        spark, create_folder_receiver(spark, args.records), args.ledger
    )
    publisher.publish(read_numbered_lines(spark, args.dump), args.lines_per_wave)
    return dict(publisher.outcomes().groupBy("status").count().collect())


def publish_in_order(spark: SparkSession, args: Args) -> dict:
    """Publish a dump with each record's place within its key, saving progress after every group."""
    publisher = OrderedPublisher(
        spark, create_arrival_log(spark, args.records), args.ledger
    )
    return {"finished": publisher.publish(read_numbered_lines(spark, args.dump))}


def stream(spark: SparkSession, args: Args) -> None:
    """Run the three per-batch analyses on a stream of records."""
    if args.records:
        records = read_records(spark, args.records)
    else:
        options = dict(option.split("=", 1) for option in args.option)
        records = read_connector(
            spark, args.format, options, {args.payload_column: "data"}
        )
    job = review_analysis(records, args.output, args.store, args.checkpoint)
    job.run(
        **({"processingTime": args.every} if args.every else {"availableNow": True})
    )


def export(spark: SparkSession, args: Args) -> None:
    """Export the result store as quoted CSV."""
    write_exports(ResultStore(spark, args.store).read(), args.exports)


def report(spark: SparkSession, args: Args) -> None:
    """Write the two histograms, the sentiment split and the keyword ranking of exported results."""
    write_reports(spark, args.exports, args.output)


def summarise(spark: SparkSession, args: Args) -> None:
    """Analyse a dump, store and export the results, and write the reports, all below one folder."""
    analyse_and_report(spark, args.dump, args.output, *_load_word_lists(spark, args))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Analyse business reviews with Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(job: Callable, *locations: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in locations:
            command.add_argument(f"--{name}", required=True, help=_PATH_ARG_HELP[name])
        return command

    for command in (
        add(analyse, "dump", "output", "store"),
        add(validate, "dump", "output"),
        add(summarise, "dump", "output"),
        add(update, "dump", "table", "store"),
        add(learn, "history", "dump", "output"),
    ):
        command.add_argument("--lexicon", help="Parquet table of token and valence")
        command.add_argument("--modifiers", help="Parquet table of word and effect")
        command.add_argument("--stop-words", help="Parquet table of word")
    add(ingest, "dump", "table", "quarantine")
    add(merge, "dump", "table", "quarantine")
    add(refresh, "dump", "table").add_argument(
        "--load", required=True, help="a name that identifies this dump"
    )

    command = add(resample, "dump", "output")
    command.add_argument("--sizes-mb", type=int, nargs="+", default=SIZES_MB)
    command.add_argument("--seed", type=int, default=0)

    add(publish, "dump", "records", "ledger").add_argument("--lines-per-wave", type=int)
    add(publish_in_order, "dump", "records", "ledger")

    command = add(stream, "output", "store", "checkpoint")
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--records", help=_PATH_ARG_HELP["records"])
    source.add_argument("--format", help="a streaming connector to read instead")
    command.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a connector option",
    )
    command.add_argument(
        "--payload-column",
        default="data",
        help="the connector's column with the JSON bytes",
    )
    command.add_argument(
        "--every",
        help="trigger interval such as '10 seconds'; without it, catch up and stop",
    )

    add(export, "store", "exports")
    add(report, "exports", "output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print what it reports as a line of JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    summary = args.job(build_session(f"starsift {args.command}"), args)
    if summary is not None:
        print(json.dumps(summary, sort_keys=True))


def _load_word_lists(spark: SparkSession, args: Args) -> tuple[Lexicon, StopWords]:
    return load_lexicon(spark, args.lexicon, args.modifiers), load_stop_words(
        spark, args.stop_words
    )
