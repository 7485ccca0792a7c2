"""Batch jobs on a graph of titled pages."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module
from inspect import signature

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pagehop.functions.names import parse_name
from pagehop.functions.ordering import ORDERS
from pagehop.graph import LinkGraph, open_graph
from pagehop.operators.frames import literal_table
from pagehop.operators.pagerank import (
    DEFAULT_TOLERANCE,
    FINE_TOLERANCE,
    Iterations,
    StopRule,
    Tolerance,
)
from pagehop.plans import names, topics
from pagehop.plans.loading import GraphStore
from pagehop.plans.report import write_report
from pagehop.plans.requests import AnswerSettings, answer_requests
from pagehop.session import build_session
from pagehop.sources import generators
from pagehop.sources.link_files import write_links
from pagehop.sources.scratch import temporary_tables
from pagehop.sources.tables import NAME_WORDS_SCHEMA, REQUESTS_SCHEMA
from pagehop.sources.title_files import write_titles
from pagehop.sources.versions import VersionedFolder

# A job returns a DataFrame, or a message if it wrote its own output.
Job = Callable[[SparkSession, Namespace], DataFrame | str]
CommandFactory = Callable[[str, Job], ArgumentParser]

PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Print an error and exit with status 2 on invalid arguments or input."""
    logging.basicConfig(level=logging.WARNING)
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        with temporary_tables():
            _output_result(
                args.job(SparkSession.getActiveSession() or build_session(), args), args
            )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _output_result(result: DataFrame | str, args: Namespace) -> None:
    if isinstance(result, str):
        print(result)
    elif args.output:
        print(
            VersionedFolder(result.sparkSession, args.output).write_table(result).path
        )
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _graph(spark: SparkSession, args: Namespace) -> LinkGraph:
    return (
        GraphStore(spark, args.store).open()
        if args.store
        else open_graph(spark, *args.files)
    )


def _run_load(spark: SparkSession, args: Namespace) -> str:
    """Load a titles file and a links file into a store, replacing the graph in it."""
    counts = GraphStore(spark, args.store).load(
        args.titles, args.links, args.keep_serving
    )
    return (
        f"Loaded {counts.n_pages} pages and {counts.n_links} links:"
        f" {counts.n_vertices} vertices, {counts.n_untitled} of them untitled."
    )


def _run_rank_name(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the most prominent page for a person's name."""
    return names.rank_name(
        _graph(spark, args),
        args.name,
        args.order_by,
        args.stop,
        args.personal_stop,
        args.separator,
    )


def _run_separation(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the links that lead from their pages to yours."""
    name_pair = (args.your_name, args.their_name)
    return names.name_separations(_graph(spark, args), [name_pair], args.separator)


def _run_path(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a shortest chain of pages from theirs to yours."""
    graph = _graph(spark, args)
    return names.separation_path(graph, args.your_name, args.their_name, args.separator)


def _run_related(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the two-way neighbours of each page about a topic."""
    related_df = topics.related_topics(
        _graph(spark, args), args.topic, args.stop, args.distinct
    )
    return related_df.orderBy("id", "position")


def _run_deep(spark: SparkSession, args: Namespace) -> DataFrame:
    """Suggest pages from the strong components of the pages about a topic."""
    return topics.deep_related_topics(
        _graph(spark, args),
        args.topic,
        args.count,
        args.order_by,
        args.max_iterations,
        args.stop,
    ).orderBy("position")


def _run_answer(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a Parquet table of requests."""
    requests_df = spark.read.schema(REQUESTS_SCHEMA).parquet(args.requests)
    settings = AnswerSettings(
        args.separator, args.stop, args.personal_stop, args.max_iterations
    )
    return answer_requests(_graph(spark, args), requests_df, settings)


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write ranked neighbourhoods, name matches, components and distances to a name."""
    return write_report(
        _graph(spark, args), args.folder, args.name, args.separator, args.stop
    )


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made job of pagehop.queries on a data folder."""
    options = dict(option.split("=", 1) for option in args.options)
    _, _, *valid_options = signature(args.function).parameters
    if unknown := options.keys() - set(valid_options):
        raise ValueError(
            f"unknown options {sorted(unknown)}; this job takes {valid_options}"
        )
    return args.function(spark, args.data_dir, **options)


def _resolve_query(name: str) -> Callable[..., DataFrame]:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"pagehop.queries.{module_name}"), function_name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise ValueError(f"there is no job {name!r} in pagehop.queries") from error


def _generate_numbered_pages(spark: SparkSession, args: Namespace) -> str:
    """Write a titles file of numbered pages."""
    return write_titles(generators.numbered_pages(spark, args.pages), args.folder)


def _generate_named_pages(spark: SparkSession, args: Namespace) -> str:
    """Write a titles file of pages with random names."""
    rows = [(word, "first") for word in args.first] + [
        (word, "last") for word in args.last
    ]
    words_df = literal_table(spark, rows, NAME_WORDS_SCHEMA)
    return write_titles(
        generators.named_pages(words_df, args.pages, args.seed), args.folder
    )


def _generate_random_links(spark: SparkSession, args: Namespace) -> str:
    """Write a links file with random endpoints."""
    links_df = generators.random_links(spark, args.pages, args.links, args.seed)
    return write_links(links_df, args.folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pagehop", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Job) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    def add_query_command(name: str, job: Job) -> ArgumentParser:
        subparser = add_command(name, job)
        source = subparser.add_mutually_exclusive_group(required=True)
        source.add_argument("--store", help="a folder that 'load' has filled")
        source.add_argument(
            "--files", nargs=2, metavar=("TITLES", "LINKS"), help="text or Parquet"
        )
        _add_output_argument(subparser)
        return subparser

    load = add_command("load", _run_load)
    for path_arg in ("titles", "links", "store"):
        load.add_argument(path_arg)
    load.add_argument(
        "--keep-serving", action="store_true", help="keep the old graph meanwhile"
    )

    run = add_command("run", _run)
    run.add_argument(
        "function",
        type=_make_argument_type(_resolve_query),
        help="such as ranking.topic_pagerank",
    )
    run.add_argument("data_dir")
    run.add_argument(
        "options", nargs="*", metavar="NAME=TEXT", help="such as topic=river"
    )
    _add_output_argument(run)

    answer = add_query_command("answer", _run_answer)
    answer.add_argument("requests")
    _add_name_arguments(answer)
    _add_convergence_arguments(answer, DEFAULT_TOLERANCE)
    _add_convergence_arguments(answer, DEFAULT_TOLERANCE, prefix="personal-")
    _add_max_iterations_argument(answer)

    _add_name_commands(add_query_command)
    _add_topic_commands(add_query_command)
    _add_generator_commands(add_command)
    return parser


def _add_name_commands(add_command: CommandFactory) -> None:
    rank_name = add_command("rank-name", _run_rank_name)
    _add_name_arguments(rank_name, "name")
    rank_name.add_argument("--order-by", choices=ORDERS, default="rank")
    _add_convergence_arguments(rank_name, DEFAULT_TOLERANCE)
    _add_convergence_arguments(rank_name, DEFAULT_TOLERANCE, prefix="personal-")

    _add_name_arguments(
        add_command("separation", _run_separation), "your_name", "their_name"
    )
    _add_name_arguments(add_command("path", _run_path), "your_name", "their_name")

    report = add_command("report", _run_report)
    _add_name_arguments(report, "name", separator="_")
    report.add_argument("folder", help="where the report's tables go")
    _add_convergence_arguments(report, FINE_TOLERANCE)


def _add_topic_commands(add_command: CommandFactory) -> None:
    related = add_command("related", _run_related)
    deep = add_command("deep", _run_deep)
    for parser in (related, deep):
        parser.add_argument("topic", help="text to look for in titles")
        _add_convergence_arguments(parser, DEFAULT_TOLERANCE)
    related.add_argument(
        "--distinct", action="store_true", help="list each neighbour once"
    )
    deep.add_argument("count", type=int, help="how many pages to suggest")
    deep.add_argument("--order-by", choices=ORDERS, default="rank")
    _add_max_iterations_argument(deep)


def _add_max_iterations_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-iterations", type=int, help="limit for components; else exact"
    )


def _add_generator_commands(add_command: CommandFactory) -> None:
    numbered = add_command("numbered-pages", _generate_numbered_pages)
    named = add_command("named-pages", _generate_named_pages)
    links = add_command("random-links", _generate_random_links)
    for parser in (numbered, named, links):
        parser.add_argument("folder")
        parser.add_argument("--pages", type=int, default=generators.DEFAULT_PAGES)
    for parser in (named, links):
        parser.add_argument("--seed", type=int, default=0)
    for kind in ("first", "last"):
        named.add_argument(
            f"--{kind}", nargs="+", required=True, help=f"{kind} names to draw from"
        )
    links.add_argument("--links", type=int, default=generators.DEFAULT_LINKS)


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a folder for all rows, replacing earlier ones"
    )


def _add_name_arguments(
    parser: ArgumentParser, *arg_names: str, separator: str = " "
) -> None:
    for arg_name in arg_names:
        parser.add_argument(
            arg_name,
            type=_make_argument_type(parse_name),
            help="a first and a last name",
        )
    parser.add_argument(
        "--separator", default=separator, help="what joins the words of a title"
    )


def _add_convergence_arguments(
    parser: ArgumentParser, default: StopRule, prefix: str = ""
) -> None:
    group = parser.add_mutually_exclusive_group()
    common_kwargs = {"dest": f"{prefix.replace('-', '_')}stop", "default": default}
    group.add_argument(
        f"--{prefix}tolerance",
        type=_make_argument_type(lambda text: Tolerance(float(text))),
        metavar="X",
        help="rank until no page gains more than this",
        **common_kwargs,
    )
    group.add_argument(
        f"--{prefix}iterations",
        type=_make_argument_type(lambda text: Iterations(int(text))),
        metavar="N",
        help="rank for exactly this many iterations",
        **common_kwargs,
    )


def _make_argument_type(converter: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a converter so that argparse reports its ``ValueError`` message."""

    def parse_argument(text: str) -> object:
        try:
            return converter(text)
        except ValueError as error:
            raise ArgumentTypeError(str(error)) from error

    return parse_argument
