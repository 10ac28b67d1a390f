"""The corpus operators on the command line. Each reads a folder of Parquet files and writes a new one."""

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from hustings.llm.bpe import encode_texts
from hustings.llm.exact_dedup import drop_copies
from hustings.llm.jaccard import drop_near_duplicates
from hustings.llm.merges import Vocabulary
from hustings.llm.mixing import SourceMix
from hustings.llm.neighbours import Search, nearest_neighbours
from hustings.llm.prefixes import Similarity
from hustings.llm.quality import ACCEPT_THRESHOLD, train_quality_model
from hustings.llm.quotations import format_chats, link_quotations
from hustings.llm.repeats import remove_repeats
from hustings.llm.secret_scan import find_secrets
from hustings.llm.token_files import write_token_files
from hustings.session import build_session

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that ``arguments``, or the process's own, name."""
    options = _build_parser().parse_args(arguments)
    result = options.run(build_session().read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _filter_quality(docs: DataFrame, options: Options) -> DataFrame:
    """Keep the documents that a classifier, learned from some labelled ones, accepts."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(options.labels))
    return model.keep_good(docs, options.threshold)


def _drop_copies(docs: DataFrame, _: Options) -> DataFrame:
    """Keep one of each group of identical documents."""
    return drop_copies(docs)


def _drop_near_copies(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one of each group of documents with similar word shingles."""
    return drop_near_duplicates(docs, Similarity(options.words, options.threshold))


def _remove_repeats(docs: DataFrame, options: Options) -> DataFrame:
    """Cut out the passages that an earlier document has."""
    return remove_repeats(docs, options.length)


def _find_secrets(docs: DataFrame, _: Options) -> DataFrame:
    """List the spans of every document that look like credentials."""
    return find_secrets(docs)


def _mix(docs: DataFrame, options: Options) -> DataFrame:
    """Leave out and repeat documents so that the sources share a budget by weight."""
    return SourceMix(
        docs, options.weights, [options.budget], options.max_epochs
    ).documents()


def _encode(docs: DataFrame, options: Options) -> DataFrame:
    """Turn every text into the ids of a byte-level BPE vocabulary."""
    return encode_texts(docs, Vocabulary.load(options.ranks))


def _write_tokens(docs: DataFrame, options: Options) -> None:
    """Write all token ids in document order as compressed, checksummed blocks."""
    write_token_files(docs, options.output, options.tokenizer, options.end_id)


def _find_neighbours(vectors: DataFrame, options: Options) -> DataFrame:
    """Find the nearest embeddings of each query."""
    return nearest_neighbours(
        vectors,
        vectors.sparkSession.read.parquet(options.queries),
        Search(options.count),
    )


def _format_chats(messages: DataFrame, _: Options) -> DataFrame:
    """Put quoted threads in reply order and write them as chats without the quotations."""
    return format_chats(link_quotations(messages))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hustings.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Callable[[DataFrame, Options], DataFrame | None],
    ) -> Callable[..., argparse.Action]:
        command = commands.add_parser(
            run.__name__[1:].replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        command.add_argument("input", help="folder to read")
        command.add_argument("output", help="new folder to write")
        return command.add_argument

    for run in (_drop_copies, _find_secrets, _format_chats):
        add(run)

    option = add(_filter_quality)
    option("--labels", required=True, help="Parquet table of doc_id and quality")
    option(
        "--threshold",
        type=float,
        default=ACCEPT_THRESHOLD,
        help="lowest score to keep (default: %(default)s)",
    )

    option = add(_drop_near_copies)
    option(
        "--words",
        type=int,
        default=Similarity.words,
        help="words in a shingle (default: %(default)s)",
    )
    option(
        "--threshold",
        type=Fraction,
        default=Similarity.threshold,
        help="least similarity (default: %(default)s)",
    )

    option = add(_remove_repeats)
    option(
        "--length",
        type=int,
        default=50,
        help="fewest bytes that count as a repeat (default: %(default)s)",
    )

    option = add(_mix)
    option(
        "--weights",
        type=float,
        nargs="+",
        required=True,
        help="taken in turn by the sources in sorted order",
    )
    option(
        "--budget",
        type=float,
        default=1.0,
        help="multiple of the corpus's words (default: %(default)s)",
    )
    option(
        "--max-epochs",
        type=int,
        default=2,
        help="most copies of one document (default: %(default)s)",
    )

    option = add(_encode)
    option("--ranks", required=True, help="rank file of the vocabulary")

    option = add(_write_tokens)
    option("--tokenizer", required=True, help="JSON file of the tokenizers library")
    option(
        "--end-id",
        type=int,
        default=0,
        help="id that ends each document (default: %(default)s)",
    )

    option = add(_find_neighbours)
    option("--queries", required=True, help="Parquet table of vec_id and embedding")
    option(
        "--count",
        type=int,
        default=Search.k,
        help="neighbours of each query (default: %(default)s)",
    )
    return parser
