"""Detect and redact secrets: matches of known patterns, plus any long string classified as random.

Two second-order character Markov models are trained from labelled samples, one on random strings and one on natural
text (words and identifiers). A string is a secret when it is much more likely under the first than the second. The
model is a single table of log-likelihood ratios whose size is fixed by the alphabet, and scanning needs no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    initcap,
    left,
    lit,
    lower,
    make_valid_utf8,
    md5,
    pmod,
    regexp_extract_all,
    replace,
    right,
    sha1,
    split,
    stack,
    substring,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fieldtally.llm import arrays
from fieldtally.llm.columns import hash_sample, row_key, text_column
from fieldtally.llm.shared import PortableBroadcast

# Maps each kind to its regex and the minimum length of the last capture group, which holds the secret value.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
SECRET_KINDS = (*PATTERNS, "random")
ALPHABET = ascii_letters + digits + "+/_-"
PLACEHOLDER = "[SECRET]"

# Code 0 represents any character outside the alphabet, and therefore also the start of a string.
_NUM_SYMBOLS = len(ALPHABET) + 1
_BYTE_TO_CODE = np.array(
    [ALPHABET.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)
_FIRST_SEPARATOR_CODE = _BYTE_TO_CODE[ord("+")]
# Weight, as a pseudocount, of the next shorter context's probabilities when smoothing a context's counts.
_SMOOTHING = 32.0
# Log-likelihood margin, in bits, needed to confidently classify a substring as random or natural text.
_PLAIN_BITS = 10.0
_OFFSET_FIELDS = dict.fromkeys(["start", "end", "secret_start"], pa.int64())
_SCORED_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_OFFSET_FIELDS, "bits_per_char": pa.float64()})
)


class Span(NamedTuple):
    """A full match. For assignments, ``secret_start`` points to the value after the name and operator."""

    kind: str
    start: int
    end: int
    secret_start: int


@dataclass(frozen=True)
class RandomnessModel:
    """A character trigram model whose ``log_ratios`` are log-likelihood ratios, in bits, of random to natural text.

    A run of at least ``min_length`` alphabet characters is a secret if its mean score reaches ``min_bits_per_char``.
    Otherwise, each of its substrings of at least that length is tested against the same threshold, to catch keys
    embedded in paths or identifiers. Overlapping matches are merged, and leading and trailing natural text is trimmed.
    """

    log_ratios: np.ndarray
    min_length: int = 16
    min_bits_per_char: float = 1.0

    def bits_per_char(self, strings: pa.Array) -> np.ndarray:
        """Return the mean log-likelihood ratio of each string's alphabet characters, or zero if it has none."""
        rows, trigrams = _extract_trigrams(strings)
        scores = np.bincount(rows, self.log_ratios[trigrams], len(strings))
        return scores / np.maximum(np.bincount(rows, minlength=len(strings)), 1)

    def random_runs(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Return ``(row, start, end)`` for each run or substring classified as random, with offsets in code points."""
        data, offsets = arrays.flatten_strings(_append_space(texts))
        codes = _BYTE_TO_CODE.take(data)
        starts, ends = arrays.find_true_runs(codes > 0)
        meets_min_length = ends - starts >= self.min_length
        starts, lengths = starts[meets_min_length], (ends - starts)[meets_min_length]
        scores = np.add.reduceat(
            self.log_ratios[_extract_run_trigrams(codes, starts, lengths)],
            arrays.lengths_to_offsets(lengths)[:-1],
        )
        is_random = scores >= self.min_bits_per_char * lengths
        full_matches = np.column_stack([starts, lengths])[is_random]
        matches = np.vstack(
            [
                full_matches,
                *self._random_stretches(codes, starts[~is_random], lengths[~is_random]),
            ]
        )
        starts, lengths = matches[matches[:, 0].argsort()].T

        rows = np.searchsorted(offsets, starts, "right") - 1
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        continuation_counts = np.searchsorted(
            continuation_positions, starts
        ) - np.searchsorted(continuation_positions, offsets[rows])
        starts = starts - offsets[rows] - continuation_counts
        return zip(rows.tolist(), starts.tolist(), (starts + lengths).tolist())

    def _random_stretches(
        self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the start and length of each secret embedded in the given runs."""
        positions = arrays.concatenate_ranges(starts, lengths)
        scores = self.log_ratios[_extract_run_trigrams(codes, starts, lengths)]
        ends = _find_nonnegative_span_ends(
            scores - self.min_bits_per_char, arrays.lengths_to_offsets(lengths)
        )
        candidate_starts = np.flatnonzero(
            ends - np.arange(len(ends)) >= self.min_length
        )
        max_ends = np.maximum.accumulate(ends[candidate_starts])
        group_offsets = arrays.find_run_offsets(
            np.cumsum(candidate_starts >= np.append(0, max_ends)[:-1])
        )
        for start, end in zip(
            candidate_starts[group_offsets[:-1]], max_ends[group_offsets[1:] - 1]
        ):
            span_scores = scores[start:end]
            is_separator = codes[positions[start:end]] >= _FIRST_SEPARATOR_CODE
            prefix_length = self._ordinary_lead(span_scores, is_separator)
            length = (
                end
                - start
                - prefix_length
                - self._ordinary_lead(span_scores[::-1], is_separator[::-1])
            )
            if length >= self.min_length:
                yield positions[start] + prefix_length, length

    def _ordinary_lead(self, scores: np.ndarray, is_separator: np.ndarray) -> int:
        """Return the natural-text prefix length to trim. Keys also contain separators, so ambiguous words are kept."""
        prefix_length = word_start = 0
        for separator in np.flatnonzero(is_separator):
            prefix_sums = np.append(0, np.cumsum(scores[prefix_length:separator]))
            max_subarray_sums = prefix_sums - np.minimum.accumulate(prefix_sums)
            if max_subarray_sums.max() >= _PLAIN_BITS:
                break
            if (
                max_subarray_sums[-1] == 0
                and scores[word_start:separator].sum() <= -_PLAIN_BITS
            ):
                prefix_length = separator + 1
            word_start = separator + 1
        return prefix_length


def build_training_samples(docs: DataFrame, max_documents: int = 1_000) -> DataFrame:
    """Generate ``sample`` and ``is_random`` training rows from sampled documents, for users without labelled data.

    Natural samples are the documents' words, plus identifiers, paths and numbers derived from neighbouring words.
    Random samples are digests of the same phrases, in the encodings commonly used for keys.
    """
    texts = hash_sample(
        docs.select(row_key(docs), text_column(docs)), col("row_key"), max_documents
    ).distinct()
    phrase_pattern = r"(?<![\w+/=-])[A-Z]?[a-z]+(?: [a-z]+){0,2}(?![\w+/=-])"
    phrases = texts.select(
        explode(regexp_extract_all("text", lit(phrase_pattern), 0)).alias("phrase")
    ).distinct()

    words = split(lower("phrase"), " ")
    digest = md5("phrase")
    number = F.abs(xxhash64("phrase") % 10**18)
    pascal_case = replace(initcap("phrase"), lit(" "))
    base64 = substring(F.base64(unhex(sha1("phrase"))), 1, 26)
    base36 = concat(
        conv(left(digest, lit(16)), 16, 36), conv(right(digest, lit(16)), 16, 36)
    )

    def choose_by_hash(*choices: Column) -> Column:
        choice_index = pmod(F.hash("phrase"), len(choices))
        return coalesce(
            *(when(choice_index == i, choice) for i, choice in enumerate(choices))
        )

    natural_sample = choose_by_hash(
        pascal_case,
        concat(pascal_case, number % 100),
        array_join(words, ""),
        array_join(words, "_"),
        upper(array_join(words, "_")),
        concat_ws("-", words, number % 10_000),
        concat_ws("/", words, number % 1_000, words[0]),
        number.cast("string"),
    )
    random_sample = choose_by_hash(
        digest,
        upper(digest),
        base64,
        translate(base64, "+/", "-_"),
        base36,
        lower(base36),
    )
    return phrases.select(
        stack(lit(2), natural_sample, lit(False), random_sample, lit(True)).alias(
            "sample", "is_random"
        )
    )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train a model by counting the character trigrams of ``sample`` per ``is_random`` label, ignoring rows with nulls.

    If either class has no samples, the model detects nothing.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS), np.int64)
        for batch in batches:
            rows, trigrams = _extract_trigrams(batch["sample"])
            np.add.at(counts, (batch["label"].to_numpy()[rows], *trigrams), 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    valid_samples = samples.select(
        "sample", col("is_random").cast("int").alias("label")
    ).dropna()
    flat_indices, totals = (
        valid_samples.mapInArrow(count_trigrams, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
        .columns
    )
    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
    natural_counts, random_counts = counts
    return RandomnessModel(
        np.log2(
            _estimate_transition_probabilities(random_counts)
            / _estimate_transition_probabilities(natural_counts)
        )
        * (natural_counts.any() and random_counts.any())
    )


def find_secrets(docs: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` of ``kind``, ``start`` and exclusive ``end``, in code points.

    A span covers the full match, and its secret begins at ``secret_start``. ``bits_per_char`` is the model's score for
    that secret, which distinguishes likely keys from placeholders such as ``password=your_password_here``.

    Spans are sorted by start, then in ``SECRET_KINDS`` order. Spans from different patterns may overlap; a random run
    is omitted if a pattern match covers it. Null and empty texts have no spans.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def find_spans(texts: pa.Array) -> pa.Array:
        return _score_spans(
            texts, _scan_texts(texts, broadcast_model.value), broadcast_model.value
        )

    find_spans_udf = arrow_udf(find_spans, from_arrow_type(_SCORED_SPANS_TYPE))
    return docs.select("doc_id", find_spans_udf(text_column(docs)).alias("spans"))


def redact_secrets(
    docs: DataFrame, model: RandomnessModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each group of overlapping secrets in ``text`` with ``placeholder``, preserving key names and nulls."""
    broadcast_model = PortableBroadcast(docs.sparkSession, model)

    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _scan_texts(texts.fill_null(""), broadcast_model.value)
        redacted = [
            _redact_spans(texts[row].as_py(), spans, placeholder)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts, list(map(bool, spans_by_row)), pa.array(redacted, texts.type)
        )

    return docs.withColumn("text", arrow_udf(redact, "string")(make_valid_utf8("text")))


def _scan_texts(texts: pa.Array, model: RandomnessModel) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        # Use Arrow as a fast prefilter, then extract offsets only from the texts that match.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans = (
                Span(kind, *match.span(), match.start(match.lastindex))
                for match in matches
            )
            spans_by_row[row] += [
                span for span in spans if span.end - span.secret_start >= min_length
            ]
    for row_slice in arrays.slice_by_text_bytes(texts):
        for row, start, end in model.random_runs(texts[row_slice]):
            spans_by_row[row_slice.start + row].append(
                Span("random", start, end, start)
            )
    return [
        list(_sort_and_filter_spans(spans)) if spans else spans
        for spans in spans_by_row
    ]


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.kind in PATTERNS or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)


def _score_spans(
    texts: pa.Array, spans_by_row: list[list[Span]], model: RandomnessModel
) -> pa.ListArray:
    secrets = []
    for row, spans in enumerate(spans_by_row):
        if spans:
            text = texts[row].as_py()
            secrets += [text[span.secret_start : span.end] for span in spans]
    scores = iter(model.bits_per_char(pa.array(secrets, pa.string())).tolist())
    return pa.array(
        [[(*span, next(scores)) for span in spans] for spans in spans_by_row],
        _SCORED_SPANS_TYPE,
    )


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span.secret_start, span.end) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _append_space(texts: pa.Array) -> pa.Array:
    """Append a space to each text so that runs cannot cross row boundaries."""
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")


def _extract_trigrams(strings: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the row index and trigram of each alphabet character."""
    data, offsets = arrays.flatten_strings(_append_space(strings))
    codes = _BYTE_TO_CODE.take(data)
    starts, ends = arrays.find_true_runs(codes > 0)
    return arrays.offsets_to_row_indices(offsets)[codes > 0], _extract_run_trigrams(
        codes, starts, ends - starts
    )


def _extract_run_trigrams(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the codes of the trigram ending at each character of the runs, zero-padded at the start of each run."""
    positions = arrays.concatenate_ranges(starts, lengths)
    offsets_in_run = positions - np.repeat(starts, lengths)
    return tuple(
        np.where(offsets_in_run >= lag, codes[positions - lag], 0) for lag in (2, 1, 0)
    )


def _find_nonnegative_span_ends(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return, for each start position, the end of the longest span within its row that has a nonnegative sum.

    If there is no such span, the result is at most the start position. Complex numbers sort by their real part
    first, so encoding the row index there keeps rows separate.
    """
    rows = arrays.offsets_to_row_indices(offsets)
    prefix_sums = np.cumsum(values)
    suffix_max = np.maximum.accumulate((1j * prefix_sums - rows)[::-1])
    return len(values) - np.searchsorted(suffix_max, 1j * (prefix_sums - values) - rows)


def _estimate_transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate the probability of each character given the previous two, smoothed towards shorter contexts."""
    probabilities = 1 / len(ALPHABET)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probabilities = (ngram_counts + _SMOOTHING * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return probabilities
