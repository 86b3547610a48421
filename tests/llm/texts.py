"""Synthetic corpora for testing the text operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = (
    "an",
    "be",
    "ço",
    "di",
    "Er",
    "fu",
    "gä",
    "ho",
    "in",
    "ju",
    "ka",
    "lo",
    "mé",
    "nu",
    "水",
    "🙂",
)
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "batch",
    "input_1",
    "node",
    "id",
    "head",
    "length",
    "hits",
    "cut",
    "draw",
    "page",
    "a.b`c",
)


def generate_text(seed: int, n_words: int, syllables: int = 3) -> str:
    """Generate a seeded sequence of random words ending with a period."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, syllables)))
            for _ in range(n_words)
        )
        + "."
    )


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) pairs that exercise edge cases.

    Covers nulls, blanks, duplicate texts, rows and IDs, shared passages, repeating patterns and a long document.
    """
    passage = generate_text(1, 60)
    original = generate_text(2, 150)
    edited_words = original.split()
    edited_words[70] = "changed"
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        original,
        original,
        " ".join(edited_words),
        original.replace(" ", " \n\t"),
        original.upper(),
        f"{generate_text(3, 40)} {passage} {generate_text(4, 40)}",
        f"{passage}\n{generate_text(5, 80)}",
        f"{generate_text(6, 45)} {generate_text(7, 5)} {generate_text(6, 45)}",
        "a" * 700,
        "la " * 1500,
        "to be or not " * 9,
        "nul\x00byte no\xa0break line\u2028end ▁mark <s> </s>  two  spaces "
        + generate_text(8, 50),
        f"{generate_text(9, 30_000)} {passage}",
        *(generate_text(seed, seed) for seed in range(10, 70, 3)),
    ]
    duplicate_row = (500, generate_text(100, 70))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (500, generate_text(101, 70)),
        (None, generate_text(102, 60)),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples, optionally followed by language and source."""
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=row[1] and len(row[1]) or None)
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    return {row.doc_id: row for row in df.collect()}


def flag_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of True flags."""
    boundaries = [
        pos
        for pos, (prev, curr) in enumerate(zip([False, *flags], [*flags, False]))
        if prev != curr
    ]
    return list(zip(boundaries[::2], boundaries[1::2]))
