"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve the ``documents`` schema.

Run ``corpus_pipeline.py <data> <output>`` to write the sequences or resume an interrupted run.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tengen.llm.decontamination import decontaminate
from tengen.llm.near_duplicates import drop_near_duplicates
from tengen.llm.packing import assemble_sequences, pack_pieces
from tengen.llm.pseudonyms import pseudonymise
from tengen.llm.quality import filter_by_quality
from tengen.llm.queries import (
    PACKED_COLUMNS,
    SEQUENCE_TOKENS,
    get_pseudonym_key,
    read_text_table,
    require_pseudonym_key,
    build_training_pieces,
)
from tengen.session import open_session, settings
from tengen.sources.scratch import SCRATCH_WRITE_CONF, release, save, working_tables
from tengen.sources.store import Store


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity exceeds the threshold for their language."""
    return filter_by_quality(docs, read_text_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents with too little text remaining."""
    return decontaminate(docs, read_text_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII (personal numbers, dates and addresses) with format-preserving pseudonyms."""
    return pseudonymise(docs, get_pseudonym_key(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its assigned sequence, offset and token IDs."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS).select(
        *PACKED_COLUMNS, "ids"
    )


def join_pieces(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Assemble packed pieces into complete training sequences."""
    return assemble_sequences(pieces)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared scratch directory."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_text_table(spark, sf_dir)
    previous_tables = []
    for name, stage in cleaning_stages:
        with working_tables() as keep:
            stage_table = keep(save(stage(spark, docs, sf_dir), name))
        release(*previous_tables)
        docs = stage_table.rows
        previous_tables = [stage_table]
    return packing_stage(spark, docs, sf_dir)


def publish_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write and return the training sequences as ``(sequence_id, doc_ids, offsets, ids)`` rows.

    Each step commits a ``rows`` table to ``output_dir``, replacing the previous one. A rerun with the same directory
    resumes after the last completed step, so new input requires a new directory. The pseudonym key must be set.
    """
    require_pseudonym_key(spark)
    store = Store(spark, output_dir)
    steps = [*STAGES, ("sequences", join_pieces)]
    n_completed = max(
        (number for number, (name, _) in enumerate(steps, 1) if store.has(name)),
        default=0,
    )
    for name, step in steps[n_completed:]:
        docs = (
            read_text_table(spark, sf_dir)
            if store.is_empty()
            else store.latest().read("rows")
        )
        with settings(spark, SCRATCH_WRITE_CONF), working_tables(), store.commit(
            name
        ) as commit:
            commit.write("rows", step(spark, docs, sf_dir))
        store.retire(1)
    return store.latest().read("rows")


def main() -> None:
    """Parse the command-line arguments and run ``publish_sequences``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder to store the sequences in; give it again to resume"
    )
    args = parser.parse_args()
    print(
        f"Stored {publish_sequences(open_session(), args.data, args.output).count()} sequences in {args.output}"
    )


if __name__ == "__main__":
    main()
