"""CLI for all jobs and predefined queries, with arguments derived from function signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from forumscope.functions.site import Site
from forumscope.models import (
    STAND_IN,
    HashingModel,
    Model,
    OllamaModel,
    TokenizerFile,
    TransformersModel,
)
from forumscope.plans import (
    classify,
    community_table,
    embed,
    exports,
    ingest,
    posts,
    search,
)
from forumscope.plans.crawl import crawl_site, write_size_classes
from forumscope.plans.item_vectors import embed_and_map, embed_and_search
from forumscope.plans.vector_index import build_index, nearest_neighbours, search_index
from forumscope.plans.vector_maps import cluster_vectors, map_vectors, project_vectors
from forumscope.plans.vector_store import (
    build_vector_store,
    read_vectors,
    update_vector_store,
)
from forumscope.queries.catalog import discover_queries
from forumscope.session import create_session
from forumscope.sources import tables
from forumscope.sources.web import HttpFetcher
from forumscope.streaming.crawl import track_community_stats, track_fetch_health
from forumscope.streaming.embeddings import embed_arriving_prompts, keep_best_hits
from forumscope.streaming.feed import Feed, RunningJob
from forumscope.streaming.ingest import ingest_continuously
from forumscope.streaming.posts import alert_on_viral_posts, track_activity

JOBS = {
    "write-size-classes": write_size_classes,
    "crawl": crawl_site,
    "ingest": ingest.ingest_crawl,
    "ingest-html": ingest.ingest_html,
    "quarantine-rejects": ingest.quarantine_rejects,
    "load-communities": community_table.load_communities,
    "merge-crawl": community_table.merge_crawl,
    "export-records": exports.export_records,
    "collect-exports": exports.collect_exports,
    "merge-exports": exports.merge_exports,
    "embed-records": embed.embed_records,
    "embed-prompts": embed.embed_prompts,
    "embed-questions": embed.embed_questions,
    "embed-exports": embed.embed_exports,
    "token-states": embed.save_token_states,
    "build-vector-store": build_vector_store,
    "update-vector-store": update_vector_store,
    "ask": search.ask,
    "search-csv": search.search_csv,
    "build-index": build_index,
    "search-index": search_index,
    "neighbours": nearest_neighbours,
    "cluster": cluster_vectors,
    "project": project_vectors,
    "tsne": map_vectors,
    "embed-and-search": embed_and_search,
    "embed-and-map": embed_and_map,
    "crawl-to-search": search.crawl_to_search,
    "merge-chunks": posts.merge_chunk_range,
    "import-chunks": posts.import_chunks,
    "embed-posts": posts.embed_posts,
    "refresh-embeddings": posts.refresh_embeddings,
    "predict-virality": classify.predict_virality,
    "predict-sentiment": classify.predict_sentiment,
    "stream-ingest": ingest_continuously,
    "stream-community-stats": track_community_stats,
    "stream-fetch-health": track_fetch_health,
    "stream-embed-prompts": embed_arriving_prompts,
    "stream-standing-search": keep_best_hits,
    "stream-activity": track_activity,
    "stream-viral-alerts": alert_on_viral_posts,
}


def _build_hashing_model(width: str) -> Model:
    return HashingModel(f"stand-in-{width}", int(width)) if width else STAND_IN


_MODEL_FACTORIES = {
    "stand-in": _build_hashing_model,
    "transformers": TransformersModel,
    "ollama": OllamaModel,
    "tokenizer": TokenizerFile,
    "python": pkgutil.resolve_name,
}


def parse_model(text: str) -> Model:
    """Parse a ``KIND:NAME`` model spec, e.g. ``ollama:small`` or ``python:my_module.MY_MODEL``."""
    kind, _, name = text.partition(":")
    if kind not in _MODEL_FACTORIES:
        raise argparse.ArgumentTypeError(
            f"start with one of: {', '.join(_MODEL_FACTORIES)}"
        )
    return _MODEL_FACTORIES[kind](name)


# DataFrame arguments are passed as table paths.
_TABLE_READERS = {
    "dump": tables.POSTS.read,
    "items": lambda spark, path: spark.read.parquet(path),
    "labels": tables.POST_LABELS.read,
    "questions": tables.SEARCH_QUERIES.read,
    "records": tables.COMMUNITY_RECORDS.read,
    "size_classes": tables.SIZE_CLASSES.read,
    "vectors": read_vectors,
}
# argparse options by type annotation. Parameters of other types can only be set from Python.
_ARGUMENT_OPTIONS_BY_TYPE = {
    "DataFrame": {"help": "path of a Parquet table"},
    "Fetcher": {
        "type": lambda text: HttpFetcher(*map(int, text.split("x"))),
        "metavar": "TASKSxTHREADS",
        "help": "how many requests may be open at once, such as 4x4",
    },
    "Mapping[str, str]": {
        "type": lambda text: dict(pair.split("=") for pair in text.split(",")),
        "metavar": "OLD=NEW,...",
    },
    "Model": {"type": parse_model, "metavar": "KIND:NAME"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Site": {"type": Site, "metavar": "BASE_URL"},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": datetime.fromisoformat},
    "float": {"type": float},
    "int": {"type": int},
    "str": {},
    "timedelta": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
    },
}


def _add_command(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        argument_default=argparse.SUPPRESS,
    )
    subparser.set_defaults(function=function)
    for parameter in inspect.signature(function).parameters.values():
        arg_options = _ARGUMENT_OPTIONS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        is_required = parameter.default is parameter.empty
        if parameter.name == "feed":
            subparser.add_argument("folder", help="where the Parquet files arrive")
            subparser.add_argument("checkpoint", help="the job's own checkpoint folder")
            subparser.add_argument(
                "--interval", help="keep polling, for instance every '1 minute'"
            )
        elif (
            arg_options is not None
            and is_required
            and parameter.kind != parameter.KEYWORD_ONLY
        ):
            subparser.add_argument(parameter.name, **arg_options)
        elif arg_options is not None:
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, required=is_required, **arg_options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forumscope", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--save", help="write the resulting rows to this new Parquet table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="QUERY")
    for name, function in discover_queries().items():
        _add_command(query_subparsers, name, function)
    return parser


def _call(spark: SparkSession, function: Callable, **kwargs):
    parameters = inspect.signature(function).parameters
    for name in _TABLE_READERS.keys() & kwargs.keys():
        kwargs[name] = _TABLE_READERS[name](spark, kwargs[name])
    if "spark" in parameters:
        kwargs["spark"] = spark
    if "feed" in parameters:
        feed_dirs = kwargs.pop("folder"), kwargs.pop("checkpoint")
        kwargs["feed"] = Feed(spark, *feed_dirs, interval=kwargs.pop("interval", None))
    result = function(**kwargs)
    return result.wait() if isinstance(result, RunningJob) else result


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("forumscope").setLevel(logging.INFO)
    master = args.pop("master")
    save_path = args.pop("save")
    result = _call(SparkSession.getActiveSession() or create_session(master), **args)
    if isinstance(result, classify.Predictions):
        result = result.rows
    if isinstance(result, DataFrame) and save_path:
        result.write.parquet(save_path)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(result)
