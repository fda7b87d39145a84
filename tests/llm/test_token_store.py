from itertools import accumulate

import numpy as np
import pytest

from fieldtally.llm import token_store
from fieldtally.llm.addressable_codes import ID_LIMIT, DacReader, encode_ids
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_CHARS,
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_rows

EOS_TOKEN_ID = 2
TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 512, 300_000])
def test_dac_reader_supports_random_access_and_range_reads(count):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.5,
        rng.zipf(1.3, count) % 50_000,
        rng.integers(ID_LIMIT, size=count),
    )
    reader = DacReader(encode_ids(ids))
    positions = rng.permutation(count)
    assert np.array_equal(reader.at(positions), ids[positions])
    for start, end in [
        (0, count),
        (count, count),
        *np.sort(rng.integers(count + 1, size=(20, 2))),
    ]:
        assert np.array_equal(reader.between(start, end), ids[start:end])


def test_encoded_text_uses_well_under_two_bytes_per_token(draw):
    (ids,) = plain.reference_token_ids([generate_text(draw, 50_000)])
    assert len(encode_ids(np.array(ids))) < 1.5 * len(ids)


@pytest.mark.parametrize(
    "damage", [lambda shard: shard[:-20], lambda shard: b"X" + shard[1:]]
)
def test_corrupt_shard_is_rejected(damage):
    with pytest.raises(ValueError, match="token shard"):
        DacReader(damage(encode_ids(np.arange(1_000))))


@pytest.mark.parametrize("tokenizer", [TOKENIZER, "word_bpe_49k.json"])
def test_store_round_trips_token_ids_in_doc_id_order(
    spark, tmp_path, draw, cluster_like, tiny_batches, tokenizer
):
    rows = [
        *edge_case_rows(),
        *(
            (draw.randrange(10**12), "".join(draw.choices(EDGE_CASE_CHARS, k=40)))
            for _ in range(150)
        ),
    ]
    store_dir = str(tmp_path / "a folder")
    token_store.write_tokens(
        create_documents_df(spark, rows),
        store_dir,
        plain.vocabulary_file(tokenizer),
        EOS_TOKEN_ID,
    )
    # Simulate an orphaned shard from a failed task attempt.
    (tmp_path / "a folder" / "shards" / "000000-00000-stray.dac").write_bytes(b"TOKDAC")

    stored_df = token_store.read_tokens(spark, store_dir)
    reference_ids = plain.reference_token_ids([text for _, text in rows], tokenizer)
    expected = [
        (doc_id, [*ids, EOS_TOKEN_ID]) for (doc_id, _), ids in zip(rows, reference_ids)
    ]
    assert_rows_equal(stored_df.drop("start"), expected)
    doc_ids, offsets, token_lists = zip(
        *sorted(collect_rows(stored_df), key=lambda row: row[1])
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(offsets) == list(accumulate(map(len, token_lists[:-1]), initial=0))

    lookups = [
        (doc_id, draw.randrange(len(ids)), ids)
        for doc_id, ids in [expected[5]] * 50 + expected[13:]
    ]
    lookups_df = create_df(
        spark,
        [*(lookup[:2] for lookup in lookups), (-1, 1), (-4, -1), (77, 0)],
        "doc_id long, position int",
    )
    assert_rows_equal(
        token_store.lookup_tokens(lookups_df, store_dir),
        ((doc_id, position, ids[position]) for doc_id, position, ids in lookups),
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_args = (
        create_documents_df(spark, []),
        str(tmp_path),
        plain.vocabulary_file(TOKENIZER),
        EOS_TOKEN_ID,
    )
    token_store.write_tokens(*write_args)
    assert token_store.read_tokens(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        token_store.write_tokens(*write_args)
