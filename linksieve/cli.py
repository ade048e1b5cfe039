"""Command-line interface with one subcommand per job, each taking its input and output paths."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import SparkSession

from linksieve.collection.clients import Limits
from linksieve.collection.lookups import LookupClients, collect_domain_records
from linksieve.collection.pages import collect_responses
from linksieve.collection.revisits import Revisits
from linksieve.errors import InputError
from linksieve.models.evaluation import MODELS
from linksieve.models.experiments import Holdout
from linksieve.operators.cleaning import Feed, select_consistent_reports
from linksieve.operators.network import PROFILES
from linksieve.plans import cleaning, domain_store, features, models, scoring, status
from linksieve.plans.inputs import DataFolder
from linksieve.session import build_session, overridden
from linksieve.settings import read_label_words
from linksieve.sources import lookup_lists
from linksieve.sources.lists import ListFolder
from linksieve.sources.outputs import FILE_FORMATS, OutputFolder
from linksieve.sources.tables import ONE_RECORD_PER_LINE_SETTING, scan_url_table
from linksieve.streaming import feeds, fetches, lists
from linksieve.streaming.runner import StreamRun

log = logging.getLogger(__name__)

Handler = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="linksieve", description="Build, featurise and score URL datasets."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        for flag, settings in (*options, ONE_RECORD_PER_LINE_OPTION):
            subparser.add_argument(flag, **settings)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linksieve").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with (
            overridden(spark, ONE_RECORD_PER_LINE_SETTING, "true")
            if args.one_record_per_line
            else nullcontext()
        ):
            _COMMANDS[args.command][0](spark, args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _option(flag: str, description: str, **settings) -> Option:
    return flag, {
        "help": description
        + (" (default: %(default)s)" if "default" in settings else ""),
        **settings,
    }


def _client(flag: str) -> Option:
    return _option(
        flag, "the client, as module:name", required=True, type=pkgutil.resolve_name
    )


def _threshold(text: str) -> tuple[str, float]:
    model, _, value = text.partition("=")
    if model not in MODELS or not 0 <= float(value) <= 1:
        raise argparse.ArgumentTypeError(
            f"give one of {', '.join(MODELS)}, '=' and a number from 0 to 1"
        )
    return model, float(value)


def _hours(text: str) -> timedelta:
    if not 0 <= float(text) < timedelta.max.days * 24:
        raise argparse.ArgumentTypeError("give a number of hours, 0 or more")
    return timedelta(hours=float(text))


INPUT_OPTION = _option("input", "a URL list; CSV if it ends in .csv, else Parquet")
ONE_RECORD_PER_LINE_OPTION = _option(
    "--one-record-per-line",
    "no CSV field holds a line break, so skip the check for one",
    action="store_true",
)
DATA_OPTION = _option(
    "--data", "the folder with the lookup lists and observation logs", required=True
)
STORE_OPTION = _option("--store", "the folder of the stored table", required=True)
OUTPUT_OPTIONS = (
    _option("--output", "the folder to write to", required=True),
    _option(
        "--format", "the format of the outputs", choices=FILE_FORMATS, default="csv"
    ),
)
LABEL_WORDS_OPTION = _option(
    "--label-words", "a file of 'word = label' lines for the feed with labels in words"
)
FEED_OPTIONS = (
    _option("primary", "the feed with numeric labels, which has priority"),
    _option("secondary", "the feed with labels in words"),
    _option(
        "--primary-columns",
        "its URL and label columns",
        nargs=2,
        default=["URL", "label"],
    ),
    _option(
        "--secondary-columns",
        "its URL and label columns",
        nargs=2,
        default=["url", "type"],
    ),
    LABEL_WORDS_OPTION,
)
COLLECTION_OPTIONS = (
    _option(
        "--in-flight",
        "requests at a time per worker",
        type=int,
        default=Limits.in_flight,
    ),
    _option(
        "--per-host",
        "page requests or handshakes at a time per host",
        type=int,
        default=Limits.per_host,
    ),
    _option("--per-registry", "WHOIS lookups at a time per top-level domain", type=int),
    _option(
        "--pause",
        "seconds that each of those places stays free after a request",
        type=float,
        default=0.0,
    ),
    _option(
        "--give-up-after",
        "failures in a row after which a place leaves its share to the next run",
        type=int,
    ),
    _option(
        "--timeout",
        "seconds to wait for an answer",
        type=float,
        default=Limits.timeout_s,
    ),
    _option(
        "--retry-after",
        "hours until a passing failure is asked again; doubles with each",
        type=_hours,
    ),
    _option(
        "--max-attempts",
        "the failures in a row that end the retries",
        type=int,
        default=Revisits.max_attempts,
    ),
    _option("--refresh-after", "hours until any target is asked again", type=_hours),
)
THRESHOLDS_OPTION = _option(
    "--thresholds",
    "such as svm=0.6, in place of the job's own",
    nargs="+",
    type=_threshold,
)
MODEL_INPUT_OPTIONS = (
    _option("input", "a feature table, or with --from-feeds a data folder"),
    _option(
        "--from-feeds",
        "clean and featurise the data folder's feeds first",
        action="store_true",
    ),
    LABEL_WORDS_OPTION,
    THRESHOLDS_OPTION,
)
STREAM_OPTIONS = (
    _option(
        "--output", "the folder for the result and the recorded progress", required=True
    ),
    _option(
        "--every",
        "keep running with this interval, such as '1 minute', rather than stop when caught up",
    ),
    _option("--files-per-batch", "the most files to take into one batch", type=int),
)
WATCH_FOLDER_OPTION = _option("folder", "the folder in which files arrive")


@_register_command(
    "lookup-lists",
    _option("suffix_list", "a file in the format of the Public Suffix List"),
    _option(
        "--shorteners", "a text file with one shortener host per line", required=True
    ),
    DATA_OPTION,
)
def _lookup_lists(spark: SparkSession, args: Namespace) -> None:
    """Write the suffix rules and watchlists into a data folder."""
    output = OutputFolder(args.data, "parquet")
    output.write(
        lookup_lists.read_public_suffix_list(spark, args.suffix_list), "suffix_rules"
    )
    output.write(lookup_lists.read_watchlists(spark, args.shorteners), "watchlists")


@_register_command("clean", *FEED_OPTIONS, *OUTPUT_OPTIONS)
def _clean(spark: SparkSession, args: Namespace) -> None:
    """Turn two labelled feeds into disjoint datasets without duplicates or conflicts."""
    cleaning.run_cleaning(spark, _build_feeds(args), _build_output_folder(args))


@_register_command(
    "clean-combined",
    *FEED_OPTIONS,
    _option("--annotate", "list each conflict's labels", action="store_true"),
    *OUTPUT_OPTIONS,
)
def _clean_combined(spark: SparkSession, args: Namespace) -> None:
    """Merge two labelled feeds into one dataset, writing duplicates and conflicts separately."""
    cleaning.run_combined_cleaning(
        spark, _build_feeds(args), _build_output_folder(args), args.annotate
    )


@_register_command(
    "merge-feeds",
    *FEED_OPTIONS,
    STORE_OPTION,
    _option("--output", "a folder to write the merged dataset to"),
    OUTPUT_OPTIONS[1],
)
def _merge_feeds(spark: SparkSession, args: Namespace) -> None:
    """Merge new feed rows into a stored cleaned dataset."""
    store = cleaning.open_cleaned_store(spark, args.store)
    cleaning.run_merge(store, _build_feeds(args))
    if args.output:
        sources = [feed.source for feed in _build_feeds(args).values()]
        cleaning.write_cleaned(
            select_consistent_reports(store.read()), sources, _build_output_folder(args)
        )


@_register_command(
    "collect-pages",
    INPUT_OPTION,
    _client("--http-client"),
    DATA_OPTION,
    *COLLECTION_OPTIONS,
)
def _collect_pages(spark: SparkSession, args: Namespace) -> None:
    """Fetch the listed URLs that have no stored response or are due for a retry or refresh."""
    urls = scan_url_table(spark, args.input)
    data = DataFolder(spark, args.data)
    collect_responses(
        urls, args.http_client, data, _build_limits(args), _build_revisit_policy(args)
    )


@_register_command(
    "collect-lookups",
    INPUT_OPTION,
    *map(_client, ("--dns-client", "--whois-client", "--tls-client")),
    DATA_OPTION,
    *COLLECTION_OPTIONS,
)
def _collect_lookups(spark: SparkSession, args: Namespace) -> None:
    """Run the DNS, WHOIS and TLS lookups for the listed URLs that are missing or due for a retry or refresh."""
    data = DataFolder(spark, args.data)
    clients = LookupClients(args.dns_client, args.whois_client, args.tls_client)
    urls = scan_url_table(spark, args.input)
    collect_domain_records(
        urls,
        data.suffixes,
        clients,
        data,
        _build_limits(args),
        _build_revisit_policy(args),
    )


@_register_command(
    "upsert-domains",
    DATA_OPTION,
    STORE_OPTION,
    _option("--run", "the number of the collection run", type=int, required=True),
)
def _upsert_domains(spark: SparkSession, args: Namespace) -> None:
    """Upsert a collection run's DNS and WHOIS logs into a stored table of domain features."""
    data = DataFolder(spark, args.data)
    store = domain_store.open_domain_store(spark, args.store)
    domain_store.upsert_domain_features(
        store, data.read("dns_records"), data.read("whois_records"), args.run
    )


@_register_command(
    "status",
    INPUT_OPTION,
    _option("--per", "what gets a row", choices=status.JOBS, default="labelled-url"),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _status(spark: SparkSession, args: Namespace) -> None:
    """Report the HTTP status of the listed URLs."""
    status.JOBS[args.per](
        args.input, DataFolder(spark, args.data), _build_output_folder(args)
    )


@_register_command(
    "lexical",
    _option("items", "tables ending in .csv or .parquet, or URLs", nargs="+"),
    _option(
        "--profile", "the feature set", choices=features.LEXICAL_PROFILES, default="v2"
    ),
    _option("--url-only", "keep no input column but the URL", action="store_true"),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _lexical(spark: SparkSession, args: Namespace) -> None:
    """Append lexical URL features."""
    features.run_lexical(
        args.items,
        DataFolder(spark, args.data),
        _build_output_folder(args),
        args.profile,
        args.url_only,
    )


@_register_command(
    "lexical-newest",
    _option("folder", "the folder with the lists"),
    _option(
        "--profile", "the feature set", choices=features.LEXICAL_PROFILES, default="v1"
    ),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _lexical_newest(spark: SparkSession, args: Namespace) -> None:
    """Append lexical URL features to the latest CSV list in a folder."""
    data = DataFolder(spark, args.data)
    features.run_lexical_on_latest(
        ListFolder(spark, args.folder), data, _build_output_folder(args), args.profile
    )


@_register_command(
    "network",
    INPUT_OPTION,
    _option(
        "--profile",
        "the rules for reading observations",
        choices=PROFILES,
        default="current",
    ),
    _option(
        "--status-column",
        "the listed status that the legacy profile checks",
        default="http_status",
    ),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _network(spark: SparkSession, args: Namespace) -> None:
    """Append the DNS, TLS, WHOIS, response and page features."""
    features.run_network(
        args.input,
        DataFolder(spark, args.data),
        _build_output_folder(args),
        args.profile,
        args.status_column,
    )


@_register_command(
    "network-newest",
    _option("folder", "the folder with the lists"),
    _option(
        "patterns", "one name pattern per dataset, such as '*_mail.csv'", nargs="+"
    ),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _network_newest(spark: SparkSession, args: Namespace) -> None:
    """Append the network features to each dataset's latest list."""
    data = DataFolder(spark, args.data)
    patterns = {pattern: pattern for pattern in args.patterns}
    features.run_network_on_latest(
        ListFolder(spark, args.folder), patterns, data, _build_output_folder(args)
    )


@_register_command(
    "full-features",
    INPUT_OPTION,
    _option(
        "--sparse",
        "write each suffix's index and the vocabulary, not a column per suffix",
        action="store_true",
    ),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _full_features(spark: SparkSession, args: Namespace) -> None:
    """Append all features of profile v0 and the one-hot suffix columns."""
    features.run_full_features(
        args.input,
        DataFolder(spark, args.data),
        _build_output_folder(args),
        args.sparse,
    )


@_register_command("train", *MODEL_INPUT_OPTIONS, *OUTPUT_OPTIONS)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the three classifiers and evaluate them and their ensemble on the holdout set."""
    models.run_training(
        _load_holdout(spark, args),
        _build_output_folder(args),
        thresholds=_get_thresholds(args),
    )


@_register_command(
    "tune",
    _option("input", "a feature table"),
    _option(
        "--ids", "the columns that identify a row", nargs="+", default=["url", "label"]
    ),
    THRESHOLDS_OPTION,
    *OUTPUT_OPTIONS,
)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Train on every numeric column, tune thresholds on the validation set and apply them to the test set."""
    models.run_tuning(
        spark,
        args.input,
        _build_output_folder(args),
        args.ids,
        thresholds=_get_thresholds(args),
    )


@_register_command(
    "cross-validate",
    *MODEL_INPUT_OPTIONS,
    _option("--folds", "the number of folds", type=int, default=10),
    *OUTPUT_OPTIONS,
)
def _cross_validate(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the four models with stratified cross-validation."""
    models.run_cross_validation(
        _load_holdout(spark, args),
        _build_output_folder(args),
        args.folds,
        thresholds=_get_thresholds(args),
    )


@_register_command("explain", *MODEL_INPUT_OPTIONS, *OUTPUT_OPTIONS)
def _explain(spark: SparkSession, args: Namespace) -> None:
    """Train the models and export each holdout prediction with its top contributing features."""
    models.run_explanation(
        _load_holdout(spark, args),
        _build_output_folder(args),
        thresholds=_get_thresholds(args),
    )


@_register_command(
    "score",
    _option("models", "the folder 'models' that train or tune wrote"),
    INPUT_OPTION,
    THRESHOLDS_OPTION,
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a URL list with saved models, computing any missing features."""
    scoring.run_scoring(
        args.models,
        args.input,
        DataFolder(spark, args.data),
        _build_output_folder(args),
        _get_thresholds(args),
    )


@_register_command(
    "drift",
    _option("baseline", "the URL list that the models were trained on"),
    _option("lists", "newer URL lists", nargs="+"),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _drift(spark: SparkSession, args: Namespace) -> None:
    """Measure each list's lexical feature drift against the baseline."""
    features.run_drift(
        args.baseline,
        args.lists,
        DataFolder(spark, args.data),
        _build_output_folder(args),
    )


@_register_command(
    "stream-clean", *FEED_OPTIONS[:2], LABEL_WORDS_OPTION, *STREAM_OPTIONS
)
def _stream_clean(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a cleaned dataset as Parquet files arrive in the two feeds' folders."""
    label_words = read_label_words(args.label_words)
    feeds.stream_clean_sources(
        _build_stream_run(spark, args), args.primary, args.secondary, label_words
    )


@_register_command("stream-status", WATCH_FOLDER_OPTION, DATA_OPTION, *STREAM_OPTIONS)
def _stream_status(spark: SparkSession, args: Namespace) -> None:
    """Upsert each URL's status as responses are collected."""
    fetches.stream_status_upsert(
        _build_stream_run(spark, args),
        args.folder,
        DataFolder(spark, args.data).suffixes,
    )


@_register_command("stream-progress", WATCH_FOLDER_OPTION, *STREAM_OPTIONS)
def _stream_progress(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly totals for a running collection."""
    fetches.stream_fetch_progress(_build_stream_run(spark, args), args.folder)


@_register_command(
    "stream-features",
    WATCH_FOLDER_OPTION,
    _option("--pattern", "the names to take", default="*.csv"),
    DATA_OPTION,
    *STREAM_OPTIONS,
)
def _stream_features(spark: SparkSession, args: Namespace) -> None:
    """Append all features to each new list, such as a status or lexical output, processing each file once."""
    lists.featurize_new_files(
        _build_stream_run(spark, args),
        args.folder,
        DataFolder(spark, args.data),
        pattern=args.pattern,
    )


@_register_command(
    "stream-score",
    WATCH_FOLDER_OPTION,
    DATA_OPTION,
    LABEL_WORDS_OPTION,
    *STREAM_OPTIONS,
)
def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score incoming URLs on lexical features with a random forest trained on the data folder's feeds."""
    data = DataFolder(spark, args.data, read_label_words(args.label_words))
    lists.stream_score_urls(_build_stream_run(spark, args), args.folder, data)


@_register_command(
    "query",
    _option(
        "name", "a function of linksieve.queries, such as reports.liveness_by_label"
    ),
    DATA_OPTION,
    *OUTPUT_OPTIONS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result."""
    try:
        query = pkgutil.resolve_name(f"linksieve.queries.{args.name}")
    except (AttributeError, ValueError) as error:
        raise InputError(f"There is no query {args.name}") from error
    _build_output_folder(args).write(query(spark, args.data), query.__name__)


def _build_output_folder(args: Namespace) -> OutputFolder:
    return OutputFolder(args.output, args.format)


def _build_feeds(args: Namespace) -> dict[str, Feed]:
    secondary = Feed(2, *args.secondary_columns, read_label_words(args.label_words))
    return {args.primary: Feed(1, *args.primary_columns), args.secondary: secondary}


def _build_limits(args: Namespace) -> Limits:
    return Limits(
        in_flight=args.in_flight,
        per_host=args.per_host,
        per_registry=args.per_registry,
        timeout_s=args.timeout,
        pause_s=args.pause,
        give_up_after=args.give_up_after,
    )


def _build_revisit_policy(args: Namespace) -> Revisits | None:
    if args.retry_after is None and args.refresh_after is None:
        return None
    return Revisits(args.retry_after, args.max_attempts, args.refresh_after)


def _get_thresholds(args: Namespace) -> dict[str, float]:
    return dict(args.thresholds or ())


def _load_holdout(spark: SparkSession, args: Namespace) -> Holdout:
    if args.from_feeds:
        return models.holdout_from_feeds(
            DataFolder(spark, args.input, read_label_words(args.label_words))
        )
    return models.holdout_from_table(spark, args.input)


def _build_stream_run(spark: SparkSession, args: Namespace) -> StreamRun:
    return StreamRun(spark, args.output, args.files_per_batch, args.every)
