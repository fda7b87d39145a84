"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *"row row_key words hashes fingerprint component_id kept spans score label ids count offset start".split(),
    *["carried", "group", "_lane", "dotted.name", "with space"],
]
# Letters used in contractions, digits, punctuation, and whitespace and its look-alikes, covering every UTF-8 length.
EDGE_CASE_CHARS = (
    "'stdmlvre aé1½.!\t\n\r\x0b\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000語😀àß"
)
SYLLABLES = "an er in on re th ti st ou ha en es or at ble tion ing ly".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with about 40% stop words."""

    def random_word() -> str:
        stop_word = rng.choice(["the", "of", "and", "a", "in"])
        return (
            stop_word
            if rng.random() < 0.4
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )

    return "".join(
        random_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for _ in range(n_words)
    ).strip()


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, Unicode and very long texts, including null ids, a duplicate id and a duplicate row."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 120)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c "),
        (-4, "one"),
        (
            -5,
            "Ünï Cödé\u00a0 İ ſ \u212a 𠮷野家で食べた。\u2028 \0 \x1c\x85 e\u0301 😀😀  it's\r\n\r\n <|endoftext|>  ",
        ),
        (-6, generate_text(rng, 30_000)),
        (-7, "ab" * 3_000),
        (None, generate_text(rng, 90)),
        (None, None),
        (-8, generate_text(rng, 80)),
        (-8, generate_text(rng, 85)),
        (-9, duplicate_text),
        (-9, duplicate_text),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang[, source]]) rows, adding map columns with conflicting names."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    extra_columns = (
        create_map(lit("unrelated"), lit(1)).alias(name) for name in CONFLICTING_COLUMNS
    )
    return (
        create_df(spark, padded_rows, SCHEMA).repartition(3).select("*", *extra_columns)
    )


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, counting duplicates and ignoring order."""
    assert Counter(map(repr, collect_rows(actual_df))) == Counter(map(repr, expected))
