"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.llm.texts import TextBlock
from tillwatch.sources.inputs import create_literal_df

DOCUMENT_SCHEMA = dict(
    doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
)
TABLE_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vor", "ne", "pil", "do", "gé", "bu"]

EDGE_CASE_TEXTS = [None, "", " \t\n", "\x00", "1234 !!", "é", "😀 中文 ß", "a" * 3000]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "size shingles digest id group start end count found overlap more secrets variant row rank "
    "place ids piece length payload refers_to keys score component_id"
).split()


def generate_text(seed: int, words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random word replacements to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(num_edits):
        words[rng.randrange(len(words))] = f"x{seed}y{edit_index}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus columns to test name collisions."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, {"doc_id": "bigint", "text": "string"})
    )


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ID."""
    return make_documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.coalesce(3).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(
    spark: SparkSession, data_dir: Path, **rows_by_table: list[tuple]
) -> str:
    """Write every table in ``TABLE_SCHEMAS`` to ``data_dir``. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        create_literal_df(spark, rows_by_table.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_text_block(texts: list[str | None]) -> TextBlock:
    """Wrap the texts in a ``TextBlock``, the representation used inside Spark tasks."""
    return TextBlock.of(pa.array(texts, pa.string()))
