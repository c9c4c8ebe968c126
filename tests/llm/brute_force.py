"""Brute-force reference implementations of the corpus operators, using plain dicts of texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations, groupby
from os.path import commonprefix

Corpus = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def find_near_duplicates(corpus: Corpus) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, kept) for each document."""
    shingles, postings = {}, defaultdict(list)
    for doc_id, text in corpus.items():
        tokens = words(ascii_lower(text))
        starts = range(max(len(tokens) - 4, 1) if tokens else 0)
        shingles[doc_id] = {tuple(tokens[start : start + 5]) for start in starts}
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, postings.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    components = connected_components(corpus, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in corpus
    ]


def remove_repeated_spans(sequences: Mapping[int, tuple | bytes], width: int):
    """Yield (doc_id, length, removed count, removed ranges, remaining items) for each document."""
    seen = set()
    for doc_id, items in sorted(sequences.items()):
        removed_mask = [False] * len(items)
        for start in range(len(items) - width + 1):
            if items[start : start + width] in seen:
                removed_mask[start : start + width] = [True] * width
            seen.add(items[start : start + width])
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(removed_mask)), removed_mask.__getitem__
            )
            if is_removed
        ]
        remaining = [
            item for item, is_removed in zip(items, removed_mask) if not is_removed
        ]
        yield doc_id, len(items), sum(removed_mask), [
            (span[0], span[-1] + 1) for span in spans
        ], remaining


def remove_repeated_words(corpus: Corpus, window: int = 20) -> list[tuple]:
    sequences = {doc_id: tuple(words(text)) for doc_id, text in corpus.items()}
    return [
        (*row, " ".join(remaining))
        for *row, remaining in remove_repeated_spans(sequences, window)
    ]


def without_repeated_bytes(corpus: Corpus, length: int = 100) -> list[tuple]:
    sequences = {doc_id: (text or "").encode() for doc_id, text in corpus.items()}
    return [
        (*row, bytes(remaining))
        for *row, remaining in remove_repeated_spans(sequences, length)
    ]


def mixing_targets(
    sizes: Mapping[str | None, int], weight_cycle=(5, 2, 1)
) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    targets: dict[str | None, float] = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3.0 * sizes[source]
            del weights[source]


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return (PII type, start, end) for each valid match, grouped by type and ordered by start."""

    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            13 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def edit_distance(left: str, right: str) -> int:
    for _ in ("start", "end"):
        prefix_len = len(commonprefix([left, right]))
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]
