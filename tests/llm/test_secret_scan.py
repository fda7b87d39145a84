"""All keys, tokens and passwords in this module are fake test data and grant no access."""

import random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
import pytest

from fieldtally.llm import secret_scan
from tests.llm import plain
from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_rows

SAMPLES = "sample string, is_random boolean"
ALPHABETS = [
    digits + "ABCDEF",
    ascii_uppercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
]
KEY = "q8Zr3LmX0vT7bN2kW9yHc4Jd"


@pytest.fixture(scope="module")
def model(spark) -> secret_scan.RandomnessModel:
    rng = random.Random(2)
    docs_df = create_documents_df(
        spark,
        [
            *edge_case_rows(),
            *((doc_id, generate_text(rng, 300)) for doc_id in range(60)),
        ],
    )
    return secret_scan.train_randomness_model(
        secret_scan.build_training_samples(docs_df, max_documents=50)
    )


def flagged_fraction(model: secret_scan.RandomnessModel, strings: list[str]) -> float:
    return len(list(model.random_runs(pa.array(strings)))) / len(strings)


def random_strings(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(rng.choice(ALPHABETS), k=rng.randint(20, 44)))
        for _ in range(count)
    ]


def test_corpus_model_distinguishes_unseen_keys_from_identifiers(model, draw):
    word_lists = [
        generate_text(draw, 8).translate(str.maketrans("", "", ".,")).split()
        for _ in range(200)
    ]
    styles = [
        "".join,
        "_".join,
        lambda words: "".join(map(str.title, words)),
        lambda words: "_".join(words).upper(),
    ]
    assert flagged_fraction(model, random_strings(draw, 500)) > 0.97
    assert (
        flagged_fraction(
            model, [style(words) for words in word_lists for style in styles]
        )
        < 0.01
    )


def test_training_labels_determine_classification(spark, draw):
    def train_model(
        negatives: list[str], positives: list[str]
    ) -> secret_scan.RandomnessModel:
        rows = [
            *((sample, False) for sample in negatives),
            *((key, True) for key in positives),
            (None, True),
            ("x", None),
        ]
        return secret_scan.train_randomness_model(create_df(spark, rows, SAMPLES))

    dna_sequences = ["".join(draw.choices("ACGT", k=30)) for _ in range(300)]
    keys = random_strings(draw, 300)
    for negatives, positives in [(dna_sequences, keys), (keys, dna_sequences)]:
        model = train_model(negatives[:200], positives[:200])
        assert (
            flagged_fraction(model, negatives[200:]),
            flagged_fraction(model, positives[200:]),
        ) == (0, 1)
    assert flagged_fraction(train_model([], keys), keys) == 0


def test_pattern_spans_match_reference_implementation(spark, model, draw, tiny_batches):
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é😀",
        ".",
    ]
    parts += ["AKIA", "ABCDEF", "0123456789abcdef", "f" * 15, "short", " = "]
    rows = [
        *edge_case_rows(),
        *enumerate("".join(draw.choices(parts, k=60)) for _ in range(400)),
    ]
    secrets_df = secret_scan.find_secrets(create_documents_df(spark, rows), model)
    expected = [(doc_id, plain.find_pattern_secrets(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(
        secret_scan.PATTERNS
    )
    pattern_spans_df = secrets_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind <> 'random') AS spans"
    )
    assert_rows_equal(
        pattern_spans_df.selectExpr(
            "doc_id", "arrays_zip(spans.kind, spans.start, spans.end)"
        ),
        (
            (doc_id, [dict(zip(["kind", "start", "end"], span)) for span in spans])
            for doc_id, spans in expected
        ),
    )


def test_random_spans_use_code_point_offsets_and_exclude_pattern_matches(spark, model):
    spans = (
        secret_scan.find_secrets(
            create_documents_df(spark, [(1, f"é😀 {KEY} token={KEY}")]), model
        )
        .first()
        .spans
    )
    assert [span[:4] for span in spans] == [
        ("random", 3, 27, 3),
        ("assign", 28, 58, 34),
    ]
    assert spans[0].bits_per_char == spans[1].bits_per_char


def test_score_distinguishes_assigned_key_from_placeholder(spark, model):
    text = f"token={KEY} password: another_thing_here secret=........"
    key, placeholder, dots = (
        secret_scan.find_secrets(create_documents_df(spark, [(1, text)]), model)
        .first()
        .spans
    )
    assert (
        placeholder.bits_per_char
        < dots.bits_per_char
        == 0
        < model.min_bits_per_char
        < key.bits_per_char
    )


def test_redaction_changes_only_secrets(spark, model):
    secret_rows = [(1, f"é {KEY}, then token = '{'0a' * 16}'. {KEY}")]
    redacted_rows = [(1, "é [SECRET], then token = '[SECRET]'. [SECRET]")]
    clean_rows = [
        row for row in edge_case_rows() if not plain.find_pattern_secrets(row[1])
    ]
    result_df = secret_scan.redact_secrets(
        create_documents_df(spark, secret_rows + clean_rows), model
    )
    assert_rows_equal(
        result_df.drop("n_chars"),
        collect_rows(
            create_documents_df(spark, redacted_rows + clean_rows).drop("n_chars")
        ),
    )


@pytest.mark.parametrize("separator", ["/", "_", "-", "+", ""])
def test_detects_keys_embedded_in_concatenated_words(model, draw, separator):
    def generate_words() -> str:
        return separator.join(
            word.strip(".,") for word in generate_text(draw, 40).split()
        )

    texts = [
        separator.join([generate_words(), KEY, generate_words(), KEY[::-1]])
        for _ in range(20)
    ]
    spans = list(model.random_runs(pa.array(texts)))
    for key in (KEY, KEY[::-1]):
        assert [
            row for row, start, end in spans if key in texts[row][start:end]
        ] == list(range(20))
    # Plus signs occur only in random training samples, so words joined by "+" may share one span with both keys.
    assert len(spans) == 40 or separator == "+"


def test_keys_containing_separators_are_fully_detected_in_paths(model, draw):
    path = "/the/rester/of/anthing" * 8 + "/"
    keys = ["".join(draw.choices(secret_scan.ALPHABET, k=32)) for _ in range(200)]
    texts = [path + key + path for key in keys]
    matched_rows = [
        row
        for row, start, end in model.random_runs(pa.array(texts))
        if keys[row] in texts[row][start:end]
    ]
    assert matched_rows == list(range(200))


def test_key_at_end_of_long_path_is_detected_and_redacted(spark, model):
    path = "é https://example.org/" + "the/rester/of/anthing/" * 8
    docs_df = create_documents_df(spark, [(1, path + KEY)])
    spans = secret_scan.find_secrets(docs_df, model).first().spans
    assert [span[:3] for span in spans] == [("random", len(path), len(path + KEY))]
    assert secret_scan.redact_secrets(docs_df, model).first().text == path + "[SECRET]"


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    model = secret_scan.train_randomness_model(
        secret_scan.build_training_samples(docs_df)
    )
    assert (
        secret_scan.find_secrets(docs_df, model).count()
        == secret_scan.redact_secrets(docs_df, model).count()
        == 0
    )
