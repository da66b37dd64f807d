"""Prepare training corpora. Tables are Parquet, and every output, model or crawl goes into a new folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.llm import (
    bpe,
    decontamination,
    exact_search,
    licenses,
    simhash,
    token_counts,
    warc,
)
from tillhouse.llm.capture_index import CaptureIndex
from tillhouse.llm.language_id import SAMPLE_BYTES, LanguageIdentifier
from tillhouse.llm.language_model import LanguageModel
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.operators.frames import union_all
from tillhouse.session import create_session
from tillhouse.sources.folders import Folder, intermediate_cleanup_scope, materialize

Command = Callable[[SparkSession, Namespace], None]

_RANK_FILE_HELP = (
    "a local .tiktoken file; by default the multilingual one in $TOKENIZER_DIR"
)


def _fit_languages(spark: SparkSession, args: Namespace) -> None:
    """Train a language identification model on labelled documents."""
    LanguageIdentifier.fit(
        spark.read.parquet(args.docs), sample_bytes=args.sample_bytes
    ).save(args.model)


def _identify(spark: SparkSession, args: Namespace) -> None:
    """Add each document's predicted language and its probability."""
    LanguageIdentifier.load(spark, args.model).identify(
        spark.read.parquet(args.docs)
    ).write.parquet(args.output)


def _fit_lm(spark: SparkSession, args: Namespace) -> None:
    """Train a language model on all the documents."""
    LanguageModel.fit(spark.read.parquet(args.docs)).save(args.model)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Compute each document's log10 probability and perplexity under a language model."""
    LanguageModel.load(spark, args.model).score(
        spark.read.parquet(args.docs)
    ).write.parquet(args.output)


def _dedup(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate documents, keeping one per group of near-duplicates."""
    deduplicated = simhash.drop_near_duplicates(
        spark.read.parquet(args.docs), args.shingle_words, args.max_distance
    )
    deduplicated.write.parquet(args.output)


def _decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents whose overlap with a benchmark reaches the contamination threshold."""
    docs = spark.read.parquet(args.docs)
    benchmark = spark.read.parquet(args.benchmark)
    decontamination.drop_contaminated(docs, benchmark, args.window_words).write.parquet(
        args.output
    )


def _encode(spark: SparkSession, args: Namespace) -> None:
    """Add each document's token ids."""
    bpe.encode(
        spark.read.parquet(args.docs), Vocabulary.read(args.ranks)
    ).write.parquet(args.output)


def _count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Idempotently apply a batch of added and removed documents to the stored token totals, then show the totals."""
    if not args.added and not args.removed:
        raise SystemExit("Name the documents with --added, --removed or both")
    vocabulary = Vocabulary.read(args.ranks)
    rollup = token_counts.TokenRollup(spark, args.totals)
    deltas = union_all(
        to_deltas(token_counts.count_tokens(spark.read.parquet(path), vocabulary))
        for path, to_deltas in (
            (args.added, token_counts.inserted),
            (args.removed, token_counts.deleted),
        )
        if path
    )
    if not rollup.commit(args.batch_id, deltas):
        print(f"Batch {args.batch_id} was committed before; nothing changed.")
    rollup.totals().orderBy("n_tokens", ascending=False).show(args.rows, truncate=False)


def _scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Detect full licence texts and licence notices in each document."""
    catalog = licenses.read_catalog(spark, args.catalog) if args.catalog else None
    licenses.scan_licenses(spark.read.parquet(args.docs), catalog).write.parquet(
        args.output
    )


def _fit_urls(spark: SparkSession, args: Namespace) -> None:
    """Train a URL classifier on a table with url and blocked columns."""
    UrlFilter.fit(spark.read.parquet(args.labelled)).save(args.model)


def _judge_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each page's URL using the longest matching rule, falling back to the classifier."""
    verdicts = UrlFilter.load(spark, args.model).judge(
        spark.read.parquet(args.pages), args.rules, args.threshold
    )
    verdicts.write.parquet(args.output)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC archives with their capture index."""
    if Folder(spark, args.crawl).names():
        raise SystemExit(f"{args.crawl} is not empty")
    captures = warc.write_archives(
        spark.read.parquet(args.pages), f"{args.crawl}/archives"
    )
    CaptureIndex.build(captures, f"{args.crawl}/index")


def _fetch_site(spark: SparkSession, args: Namespace) -> None:
    """Read the archived pages of a host and its subdomains."""
    captures = CaptureIndex(spark, f"{args.crawl}/index").find_site(args.host)
    warc.read_records(captures, f"{args.crawl}/archives").write.parquet(args.output)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Find the top-k candidates per query, excluding self-matches. Both tables need vec_id and embedding columns."""
    queries, candidates = (
        materialize(
            exact_search.quantize_vectors(
                spark.read.parquet(path), "vec_id", "embedding"
            )
        )
        for path in (args.queries, args.candidates)
    )
    exact_search.top_k(queries, candidates, args.k).withColumnRenamed(
        "id", "vec_id"
    ).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command, *arguments: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    subparser = add_command("fit-languages", _fit_languages, "docs", "model")
    subparser.add_argument("--sample-bytes", type=int, default=SAMPLE_BYTES)
    add_command("identify", _identify, "docs", "model", "output")

    add_command("fit-lm", _fit_lm, "docs", "model")
    add_command("score", _score, "docs", "model", "output")

    subparser = add_command("dedup", _dedup, "docs", "output")
    subparser.add_argument("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    subparser.add_argument(
        "--max-distance",
        type=int,
        default=simhash.MAX_DISTANCE,
        help="in bits of the fingerprint",
    )

    subparser = add_command(
        "decontaminate", _decontaminate, "docs", "benchmark", "output"
    )
    subparser.add_argument(
        "--window-words", type=int, default=decontamination.WINDOW_WORDS
    )

    add_command("encode", _encode, "docs", "output").add_argument(
        "--ranks", help=_RANK_FILE_HELP
    )

    subparser = add_command("count-tokens", _count_tokens, "totals", "batch_id")
    subparser.add_argument(
        "--added", help="new documents, and the new state of changed ones"
    )
    subparser.add_argument(
        "--removed", help="deleted documents, and the old state of changed ones"
    )
    subparser.add_argument("--ranks", help=_RANK_FILE_HELP)
    subparser.add_argument(
        "--rows", type=int, default=50, help="how many of the largest groups to show"
    )

    subparser = add_command("licenses", _scan_licenses, "docs", "output")
    subparser.add_argument(
        "--catalog",
        help="a folder of <license_id>.txt files, in place of the built-in licences",
    )

    add_command("fit-urls", _fit_urls, "labelled", "model")
    subparser = add_command("judge-urls", _judge_urls, "pages", "model", "output")
    subparser.add_argument("--threshold", type=float, default=0.5)
    for verdict in (ALLOW, BLOCK):
        parse_rule = partial(Rule.named, verdict)
        subparser.add_argument(
            f"--{verdict}",
            dest="rules",
            type=parse_rule,
            action="append",
            default=[],
            metavar="HOST/PATH",
        )

    add_command("archive", _archive, "pages", "crawl")
    add_command("fetch-site", _fetch_site, "crawl", "host", "output")
    add_command("search", _search, "queries", "candidates", "output").add_argument(
        "-k", type=int, default=10
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    with intermediate_cleanup_scope():
        args.run(create_session(), args)
