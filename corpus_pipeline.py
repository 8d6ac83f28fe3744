"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output documents, and the input directory. All
stages except the last preserve their input columns. ``run`` writes each stage's output as Parquet
to the shared checkpoint directory, so losing an executor never recomputes an earlier stage. Each
checkpoint is deleted once the next one is written. ``export`` writes the training files:

    python corpus_pipeline.py INPUT_DIR OUTPUT_DIR
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillwatch.llm.corpus import read_documents, read_table
from tillwatch.llm.decontamination import decontaminate
from tillwatch.llm.jaccard import drop_near_duplicates
from tillwatch.llm.language import filter_by_language_score, train_language_model
from tillwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_layout,
)
from tillwatch.llm.relational import keeping_only_the_result
from tillwatch.llm.secret_scan import redact_secrets
from tillwatch.session import start_session
from tillwatch.sources.scratch import scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a model on the ``lang`` labels and keep documents mostly in one of its languages.

    Drops texts that are null, contain no letters or use an unknown script. A null ``lang`` does not
    exclude a document. If all labels are null, every text containing a letter is kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate group, dropping null IDs."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop every document that quotes the benchmark, since its remaining text may leak answers."""
    return decontaminate(
        docs, read_table(spark, data_dir, "benchmark"), max_coverage=0.0
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, keeping all documents."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each tokenized document chunk a position in a training sequence."""
    return build_packing_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    return _run_stages(STAGES, spark, data_dir)


def export(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the pipeline's results as three new Parquet tables in ``output_dir``.

    ``documents`` holds the filtered and redacted texts, ``sequences`` their packed token IDs, and
    ``layout`` the position of each document chunk in those sequences.
    """
    with scope():
        _run_stages(STAGES[:-1], spark, data_dir).write.parquet(
            f"{output_dir}/documents"
        )
    with scope():
        packed_df = pack_chunks(
            tokenize_and_chunk(spark.read.parquet(f"{output_dir}/documents"))
        )
        packed_df.drop("ids").write.parquet(f"{output_dir}/layout")
        assemble_sequences(packed_df).write.parquet(f"{output_dir}/sequences")


@keeping_only_the_result
def _run_stages(
    stages: Sequence[tuple[str, Stage]], spark: SparkSession, data_dir: str
) -> DataFrame:
    *upstream_stages, (_, stage) = stages
    docs = (
        _run_stages(upstream_stages, spark, data_dir)
        if upstream_stages
        else read_documents(spark, data_dir)
    )
    return stage(spark, docs, data_dir)


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of the documents and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the documents, layout and sequences"
    )
    args = parser.parse_args()
    export(start_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
