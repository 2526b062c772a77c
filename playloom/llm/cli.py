"""The corpus command line: one subcommand per operator, from a Parquet table to a new folder."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import Field, fields
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playloom.llm.chain_dedup import Chaining, fuzzy_repeats
from playloom.llm.decontamination import Limits, decontaminate
from playloom.llm.graph_search import Search, find_nearest_neighbours
from playloom.llm.hard_negatives import Mining, hard_negatives
from playloom.llm.html_extraction import Training, extract_main_text, fit_extractor
from playloom.llm.minhash import Similarity
from playloom.llm.mixing import Mix, mix_sources
from playloom.llm.near_dedup import drop_near_duplicates
from playloom.llm.nn_descent import Descent, NeighbourGraph, build_graph
from playloom.llm.passages import remove_passages
from playloom.llm.pii import Bootstrap, detect_pii, mask_pii
from playloom.llm.prefix_trie import CONTAINER_CAPACITY, build_trie, join_node_turns
from playloom.llm.quality import QualityRules, filter_quality
from playloom.llm.sharding import write_shards
from playloom.llm.suffix_dedup import exact_repeats
from playloom.llm.token_files import write_token_files
from playloom.session import build_session
from playloom.sources.location import Location
from playloom.sources.tables import create_small_table

CliOptions = argparse.Namespace
JobSummary = dict[str, Any]


def extract(pages: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Replace the html of each page by its main text."""
    extractor = fit_extractor(
        pages, _build_settings(Training, options), options.answers
    )
    return {"rows": target.write(extract_main_text(pages, extractor).drop("html"))}


def quality(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Keep the documents that pass the base rules and the limits of their language and source."""
    return {
        "rows": target.write(
            filter_quality(docs, _build_settings(QualityRules, options))
        )
    }


def personal_data(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Store the spans of personal data in each document, and the contexts that were learnt."""
    found = detect_pii(docs, bootstrap=_build_settings(Bootstrap, options))
    return {
        "rows": (target / "spans").write(found.documents),
        "patterns": (target / "patterns").write(found.patterns),
    }


def mask(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Replace each piece of personal data by the name of its kind."""
    return {
        "rows": target.write(
            mask_pii(docs, bootstrap=_build_settings(Bootstrap, options))
        )
    }


def near_dedup(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Keep the first document of each group of near duplicates."""
    return {
        "rows": target.write(
            drop_near_duplicates(docs, _build_settings(Similarity, options))
        )
    }


def cut_repeats(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Cut out the passages that an earlier document has word for word."""
    return {
        "rows": target.write(
            remove_passages(docs, exact_repeats(docs, options.min_words))
        )
    }


def cut_fuzzy_repeats(
    docs: DataFrame, target: Location, options: CliOptions
) -> JobSummary:
    """Cut out the passages that an earlier document has, up to small edits."""
    return {
        "rows": target.write(
            remove_passages(
                docs, fuzzy_repeats(docs, _build_settings(Chaining, options))
            )
        )
    }


def cut_benchmark(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Drop the documents that a benchmark contaminates, and cut its text out of the others."""
    benchmark = target.spark.read.parquet(options.benchmark)
    return {
        "rows": target.write(
            decontaminate(docs, benchmark, _build_settings(Limits, options))
        )
    }


def mix(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Drop and repeat documents so that the sources' words follow the weights. Other sources are left out."""
    pairs = [(source, float(weight)) for source, weight in options.weight]
    weights = create_small_table(target.spark, pairs, "source string, weight double")
    return {
        "rows": target.write(mix_sources(docs, weights, _build_settings(Mix, options)))
    }


def shuffle(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Store the documents in random order, in shards of equal row counts."""
    return {"rows": write_shards(docs, target, options.shards, options.seed).count()}


def tokenize(docs: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Store the documents as compressed token ids."""
    manifest = write_token_files(
        docs,
        target,
        options.tokenizer,
        options.end_id,
        options.by_word,
        options.plane_bits,
    )
    return {"tokens": manifest["n_tokens"], "files": len(manifest["files"])}


def negatives(
    embeddings: DataFrame, target: Location, options: CliOptions
) -> JobSummary:
    """Store triplets of an anchor, a match of its label, and a row of another label that comes near."""
    return {
        "rows": target.write(
            hard_negatives(
                embeddings, expr(options.anchors), _build_settings(Mining, options)
            )
        )
    }


def index(embeddings: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Store a neighbour graph of the embeddings."""
    graph = build_graph(embeddings, _build_settings(Descent, options))
    graph.write(target)
    return {"nodes": graph.size, "rounds": graph.rounds}


def search(queries: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Store the nearest neighbours that each embedding has in a stored graph."""
    graph = NeighbourGraph.read(Location(target.spark, options.index))
    found = find_nearest_neighbours(graph, queries, _build_settings(Search, options))
    return {
        "rows": target.write(found.rows),
        "recall": found.recall,
        "beam": found.beam,
    }


def trie(turns: DataFrame, target: Location, options: CliOptions) -> JobSummary:
    """Store conversations as the nodes of their prefix trie, with each shared turn once, and where each one ends."""
    built = build_trie(turns, capacity=options.capacity)
    return {
        "nodes": (target / "nodes").write(join_node_turns(built, turns)),
        "ends": (target / "ends").write(built.ends),
    }


def _get_numeric_fields(settings: type) -> list[Field]:
    return [
        field for field in fields(settings) if isinstance(field.default, (int, float))
    ]


def _build_settings(settings: type, options: CliOptions) -> Any:
    return settings(
        **{
            field.name: getattr(options, field.name)
            for field in _get_numeric_fields(settings)
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playloom.llm", description="Prepare a text corpus for language models."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable[..., JobSummary], settings: type | None = None
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        command.set_defaults(handler=handler)
        command.add_argument(
            "--input", required=True, help="Parquet file or folder to read"
        )
        command.add_argument("--output", required=True, help="folder to make")
        for field in _get_numeric_fields(settings) if settings else ():
            option = f"--{field.name.replace('_', '-')}"
            command.add_argument(
                option,
                type=type(field.default),
                default=field.default,
                help="default: %(default)s",
            )
        return command

    add(extract, Training).add_argument(
        "--answers", help="column that holds the known main text of some pages"
    )
    add(quality, QualityRules)
    add(personal_data, Bootstrap)
    add(mask, Bootstrap)
    add(near_dedup, Similarity)
    add(cut_repeats).add_argument(
        "--min-words", type=int, default=50, help="default: %(default)s"
    )
    add(cut_fuzzy_repeats, Chaining)
    add(cut_benchmark, Limits).add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    add(mix, Mix).add_argument(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
    )
    add(negatives, Mining).add_argument(
        "--anchors", required=True, help="SQL condition that the anchors meet"
    )
    add(index, Descent)
    add(search, Search).add_argument(
        "--index", required=True, help="folder that the index command made"
    )
    add(trie).add_argument(
        "--capacity", type=int, default=CONTAINER_CAPACITY, help="default: %(default)s"
    )

    command = add(shuffle)
    command.add_argument("--shards", type=int, required=True)
    command.add_argument("--seed", type=int, default=0)

    command = add(tokenize)
    command.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    command.add_argument(
        "--end-id", type=int, required=True, help="id that ends each document"
    )
    command.add_argument(
        "--by-word",
        action="store_true",
        help="faster, for tokenizers that drop white space",
    )
    command.add_argument(
        "--plane-bits",
        type=int,
        choices=(1, 8),
        default=8,
        help="1 for bit planes, 8 for bytes",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one operator and print its summary as JSON. An output that exists already is refused."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    target = Location(build_session(), options.output)
    if target.exists():
        parser.error(f"{target} exists already")
    print(
        json.dumps(
            options.handler(target.spark.read.parquet(options.input), target, options),
            indent=2,
        )
    )
