"""Queries that run each operator on a full corpus table, given a session and an input directory.

The results are reports with one row per input row and digests instead of text, so runs can be
compared cheaply. Models are trained on a subset of the rows, and ``held_out`` flags the rest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from tillwatch.llm import warc
from tillwatch.llm.corpus import in_fold, read_documents, read_table
from tillwatch.llm.decontamination import with_overlap
from tillwatch.llm.embeddings import near_duplicate_vectors
from tillwatch.llm.jaccard import near_duplicate_groups
from tillwatch.llm.language import identify_language, train_language_model
from tillwatch.llm.packing import build_packing_layout
from tillwatch.llm.quality import quality_score, train_quality_model
from tillwatch.llm.repeats import remove_repeats
from tillwatch.llm.secret_scan import BASE_RULES, find_secrets
from tillwatch.llm.spans import total_length
from tillwatch.llm.toxicity import toxicity_score, train_toxicity_model
from tillwatch.sources.scratch import resolve_output_folder

DECISION_THRESHOLD = 0.7


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on three quarters of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, quality_score("text", model))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of the rows and predict every document's primary language and spans."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    prediction = identify_language("text", train_language_model(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id",
        "held_out",
        col("found.lang").alias("lang_pred"),
        "found.score",
        "found.spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings across all documents and hash the remaining text."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _predict_held_out(docs, held_out, toxicity_score("text", model))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label by cosine similarity >= 0.98 and keep one per group."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, make them seekable and read each record back by offset."""
    base_dir = resolve_output_folder(spark, output_dir)
    archives = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{base_dir}/archives"
    )
    seekable_archives = warc.normalise_archives(
        archives, f"{base_dir}/seekable_archives"
    )
    return warc.read_records(warc.read_index(seekable_archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, counting overlapping words and matched items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    overlaps = with_overlap(docs, read_table(spark, data_dir, "benchmark"))
    return overlaps.select(
        "doc_id",
        "overlap.n_words",
        total_length(col("overlap.word_spans")).alias("n_hit"),
        size("overlap.item_ids").cast("long").alias("n_items"),
        sha2(array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (size("overlap.word_spans") > 0).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents and pack their chunks into as few 2048-token sequences as possible."""
    return build_packing_layout(read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets found in each document, with counts and a digest of base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_findings(secrets: Column) -> Column:
        entries = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    docs = read_documents(spark, data_dir)
    return docs.select("doc_id", find_secrets("text").alias("secrets")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    )


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
