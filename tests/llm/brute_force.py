"""Brute-force Python reference implementations of the exact operators, over lists of ``(doc_id, text)``."""

import hashlib
import re
from fractions import Fraction
from itertools import combinations, groupby

Docs = list[tuple[int | None, str | None]]


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def extract_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def shingles(text: str | None, size: int = 5) -> frozenset[tuple]:
    tokens = split_on_whitespace(text)
    return frozenset(
        tuple(tokens[pos : pos + size])
        for pos in range(max(len(tokens) - size + 1, bool(tokens)))
    )


def near_duplicate_groups(docs: Docs, percent: int = 75) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in docs]
    labels = list(range(len(docs)))
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]

    def get_min_doc_id(group: int) -> int | None:
        ids = [
            doc_id
            for (doc_id, _), label in zip(docs, labels, strict=True)
            if label == group and doc_id is not None
        ]
        return min(ids, default=None)

    return [
        (doc_id, len(shingle_sets[i]), get_min_doc_id(labels[i]))
        for i, (doc_id, _) in enumerate(docs)
    ]


def remove_repeated_spans(
    docs: Docs, length: int = 50
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for pos in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[pos : pos + length], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_ids[data[pos : pos + length]] < doc_id:
                removal_mask[pos : pos + length] = b"x" * length
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", removal_mask)], remaining)
        )
    return results


def find_overlaps(
    docs: Docs, items: Docs, window: int = 10
) -> list[tuple[int, int, list[tuple]]]:
    """Return each document's word count, matched word count, and the start and length of its longest match per item."""
    items, results = [
        (item_id, extract_words(text)) for item_id, text in set(items)
    ], []
    suffixes_by_word = {}
    for index, (_, item) in enumerate(items):
        for pos in range(max(len(item) - window + 1, bool(item))):
            suffixes_by_word.setdefault(item[pos], []).append((index, item[pos:]))
    for _, text in docs:
        words, matches = extract_words(text), []
        for pos, word in enumerate(words):
            for index, suffix in suffixes_by_word.get(word, ()):
                length = next(
                    (
                        n
                        for n, w in enumerate(suffix)
                        if words[pos + n : pos + n + 1] != [w]
                    ),
                    len(suffix),
                )
                if length >= min(window, len(suffix)):
                    matches.append((index, -length, pos))
        matched = {
            word_pos
            for _, neg_len, pos in matches
            for word_pos in range(pos, pos - neg_len)
        }
        longest = [
            next(group) for _, group in groupby(sorted(matches), lambda match: match[0])
        ]
        results.append(
            (
                len(words),
                len(matched),
                [(items[index][0], pos, -neg_len) for index, neg_len, pos in longest],
            )
        )
    return results


def compute_mixture_targets(
    sizes: dict, weights: dict, share: float, max_copies: int
) -> dict:
    budget, targets = Fraction(share) * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    uncapped = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while uncapped:
        allocations = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in allocations
            if allocations[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: float(words) for source, words in allocations.items()
            }
        for source in over_cap:
            targets[source] = float(max_copies * sizes[source])
            budget -= max_copies * sizes[source]
            del uncapped[source]
    return targets


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_phrase_positions(text: str | None, phrase: str) -> list[int]:
    words = extract_words(text)
    phrase_words = extract_words(phrase)
    return [
        pos
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
