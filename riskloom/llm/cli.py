"""Command-line interface to run a corpus operator and publish its texts, spans, scores or token ids.

Cleaning steps publish a `documents` table, so one step's output directory can be the next step's data directory.
"""

import argparse
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.llm.backoff import score_documents
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from riskloom.llm.jaccard import drop_near_duplicates, similar_components
from riskloom.llm.language import fit_language_model, identify_languages
from riskloom.llm.nearest import nearest_neighbors
from riskloom.llm.personal_data import find_personal_data, redact_personal_data
from riskloom.llm.preferences import format_preferences
from riskloom.llm.queries import BENCHMARK, DOCUMENTS, EMBEDDINGS
from riskloom.llm.repeats import remove_repeated_passages
from riskloom.llm.secrets import find_secrets, redact_secrets
from riskloom.llm.tokenization import encode, load_vocabulary
from riskloom.plans.inputs import load_stored_table
from riskloom.runtime import build_session
from riskloom.sources.outputs import publishing


class Step(NamedTuple):
    """An operator with the names of its output table and input tables."""

    operator: Callable[..., DataFrame]
    writes: str
    reads: tuple[str, ...] = (DOCUMENTS,)


STEPS = {
    "find_personal_data": Step(find_personal_data, "spans"),
    "redact_personal_data": Step(redact_personal_data, DOCUMENTS),
    "find_secrets": Step(find_secrets, "spans"),
    "redact_secrets": Step(redact_secrets, DOCUMENTS),
    "identify_languages": Step(
        lambda docs: identify_languages(docs, fit_language_model(docs)), "languages"
    ),
    "similar_components": Step(similar_components, "components"),
    "count_links": Step(
        lambda docs: similar_components(docs, count_links=True), "components"
    ),
    "drop_near_duplicates": Step(drop_near_duplicates, DOCUMENTS),
    "remove_repeated_passages": Step(remove_repeated_passages, "kept_texts"),
    "find_contamination": Step(find_contamination, "matches", (DOCUMENTS, BENCHMARK)),
    "drop_contaminated": Step(drop_contaminated, DOCUMENTS, (DOCUMENTS, BENCHMARK)),
    "score_documents": Step(score_documents, "scores"),
    "encode": Step(
        lambda docs: encode(docs, load_vocabulary(docs.sparkSession)), "tokens"
    ),
    "nearest_neighbors": Step(nearest_neighbors, "neighbors", (EMBEDDINGS, "queries")),
    "format_preferences": Step(format_preferences, "pairs", ("chosen", "rejected")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom.llm", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured cluster",
    )
    subparsers = parser.add_subparsers(dest="step", required=True, metavar="step")
    for name, step in STEPS.items():
        step_parser = subparsers.add_parser(
            name, help=f"from {' and '.join(step.reads)} to {step.writes}"
        )
        step_parser.add_argument(
            "--data-dir", required=True, help="the folder with the input tables"
        )
        step_parser.add_argument(
            "--output-dir", required=True, help="the folder to publish the result in"
        )
        for table in step.reads[1:]:
            step_parser.add_argument(
                f"--{table}-dir",
                help=f"the folder with the table {table}, if it lies elsewhere",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    spark = build_session(args["cores"])
    step = STEPS[args["step"]]
    input_dfs = [
        load_stored_table(spark, args.get(f"{table}_dir") or args["data_dir"], table)
        for table in step.reads
    ]
    with publishing(spark, args["output_dir"]) as output:
        output.write(step.writes, step.operator(*input_dfs))
    print(output.path(step.writes))
