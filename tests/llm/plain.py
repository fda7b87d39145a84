"""Naive reference implementations of the text operators."""

import base64
import os
import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import tiktoken
import xxhash
from tokenizers import Tokenizer

from fieldtally.llm.word_cache import SPLIT_PATTERN
from tests.brute_force import components


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def text_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hash_bits))
        or "0",
        2,
    )


def min_component_ids(
    rows: list[tuple[int | None, int]], max_distance: int = 2
) -> list[int | None]:
    """For each (id, fingerprint) row, return the smallest non-null id in its near-duplicate component, or None."""
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (rows[a][1] ^ rows[b][1]).bit_count() <= max_distance
    ]
    component_by_row = {
        member: component for component in components(edges) for member in component
    }
    member_ids = (
        [rows[member][0] for member in component_by_row.get(i, [i])]
        for i in range(len(rows))
    )
    return [
        min((doc_id for doc_id in ids if doc_id is not None), default=None)
        for ids in member_ids
    ]


def remove_repeated_spans(
    texts: list[str | None], min_bytes: int
) -> list[tuple[int, list[dict], bytes]]:
    """Remove repeated substrings and return each text's original byte length, removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[i : i + min_bytes])
        for data in encoded
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        removed_mask, span_end = [], 0
        for i in range(len(data)):
            if (
                i + min_bytes <= len(data)
                and window_counts[hash(data[i : i + min_bytes])] > 1
            ):
                span_end = i + min_bytes
            removed_mask.append(i < span_end)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                len(data),
                [{"start": run[0], "end": run[-1] + 1} for run in runs],
                remaining,
            )
        )
    return results


def find_pattern_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment, text or "", re.ASCII | re.I)
            if len(m[2]) >= 8
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 16
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text or "")
            if len(m[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def local_alignment(left: list, right: list) -> int:
    best_score, row = 0, [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if left_word == right_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def personalised_pagerank(
    edges: set[tuple], seeds: set, iterations: int, damping: float = 0.85
) -> Counter:
    out_degrees = Counter(source for source, _ in edges)
    scores = Counter(dict.fromkeys(seeds, 1 - damping))
    for _ in range(iterations):
        prev_scores = scores
        scores = Counter(dict.fromkeys(seeds, 1 - damping))
        for source, target in edges:
            scores[target] += damping * prev_scores[source] / out_degrees[source]
    return scores


def vocabulary_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def rank_encoder(
    name: str = "byte_bpe_50k.tiktoken", pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(vocabulary_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
