import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtally.llm import bpe
from fieldtally.llm.word_cache import SPLIT_PATTERN, WordCache
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_CHARS,
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, physical_plan


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return bpe.read_vocabulary(spark, plain.vocabulary_file("byte_bpe_50k.tiktoken"))


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30)
        | st.text(st.characters(max_codepoint=0x800)),
        min_size=1,
        max_size=30,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, texts):
    ids = vocabulary.encoder()(pa.array(["cut off", *texts])[1:])
    assert ids.to_pylist() == [
        plain.rank_encoder().encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merges_match_tiktoken_across_pretoken_lengths(vocabulary, draw):
    lengths = [
        *range(1, 20),
        255,
        256,
        257,
        bpe.MAX_ROW_WIDTH,
        bpe.MAX_ROW_WIDTH + 1,
        20_000,
    ]
    alphabets = ["a", "the", "=-", " ", "é語"]
    texts = [
        "".join(draw.choices(alphabet, k=length))
        for length in lengths
        for alphabet in alphabets
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        plain.rank_encoder().encode_ordinary(t) for t in texts
    ]


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\p{L}+ ?|\p{N}{1,3}|[^\p{L}\p{N}]+"]
)
def test_documents_round_trip_without_shuffle(spark, pattern, tiny_batches):
    name = "byte_bpe_multi_50k.tiktoken"
    rows = edge_case_rows()
    vocabulary = bpe.read_vocabulary(spark, plain.vocabulary_file(name), pattern)
    encoded_df = bpe.encode_documents(create_documents_df(spark, rows), vocabulary)
    assert_rows_equal(
        encoded_df,
        (
            (doc_id, plain.rank_encoder(name, pattern).encode_ordinary(t or ""))
            for doc_id, t in rows
        ),
    )
    assert_rows_equal(
        bpe.decode_documents(encoded_df, vocabulary),
        ((doc_id, (t or "").encode()) for doc_id, t in rows),
    )
    unshuffled_df = create_df(spark, rows, "doc_id long, text string")
    assert "Exchange" not in physical_plan(
        bpe.encode_documents(unshuffled_df, vocabulary)
    )


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    encoded_df = create_df(
        spark, [(1, None), (2, []), (3, [None, 64])], "doc_id long, ids array<int>"
    )
    assert_rows_equal(
        bpe.decode_documents(encoded_df, vocabulary), [(1, b""), (2, b""), (3, b"a")]
    )
    assert (
        bpe.encode_documents(
            create_documents_df(spark, []), vocabulary, with_decoded=True
        ).count()
        == 0
    )


@pytest.mark.parametrize(("max_words", "saves_work"), [(1 << 16, True), (8, False)])
def test_word_cache_avoids_reencoding_and_is_correct_when_undersized(
    draw, max_words, saves_work
):
    def encode_as_bytes(texts: pa.Array) -> pa.ListArray:
        encoder_inputs.extend(texts.to_pylist())
        return pa.array(
            [list(text.encode()) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, np.ones(256, int), max_words)
    encoder_inputs = []
    texts = [f"{generate_text(draw, 60)} same-start-{i}-same-end" for i in range(4)]
    for text in texts * 3:
        assert cache(pa.array([text, ""])).to_pylist() == [list(text.encode()), []]
    assert (len("".join(encoder_inputs)) < len("".join(texts))) == saves_work


def test_merge_table_lookup_matches_only_known_pairs():
    left, right = np.divmod(
        np.random.default_rng(0).permutation(10_000).astype(np.int32), 100
    )
    merged_ids = bpe.MergeTable(left[:4_000], right[:4_000], np.arange(4_000)).lookup(
        left, right
    )
    assert merged_ids.tolist() == [*range(4_000), *[bpe.NO_TOKEN] * 6_000]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary([b"a", b"b", b"ab"])
