"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def text_column(docs: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(docs["text"], lit(""))).alias("text")


def doc_id_column(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("bigint").alias("doc_id")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes texts with the same id and avoids skew from duplicate texts."""
    # Cast to the exact type the key has once materialized. A cast in the join would shuffle the texts a second time.
    return (
        struct(doc_id_column(docs), xxhash64(docs["text"]))
        .cast(ROW_KEY_TYPE)
        .alias("row_key")
    )


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of once per element in an array function."""
    return transform(array(value), lambda bound: body(bound))[0]


def hash_sample(df: DataFrame, key: Column, max_keys: int) -> DataFrame:
    """Sample the rows of up to ``max_keys`` keys with the smallest hashes, independent of partitioning."""
    key_hash = xxhash64(key)
    (max_hash,) = (
        df.select(key_hash.alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(max_keys)
        .agg(F.max("draw"))
        .first()
    )
    return df.filter(key_hash <= lit(max_hash))
