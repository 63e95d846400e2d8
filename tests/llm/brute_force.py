"""Brute-force reference implementations of the operators."""

import math
import re
import string
from collections import Counter
from itertools import combinations

Texts = dict[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def copy_groups(texts: Texts) -> dict[int, tuple[int, int]]:
    """Return the lowest id and the size of each document's duplicate group."""
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0d]+", " ", text or ""), []).append(
            doc_id
        )
    return {doc_id: (min(ids), len(ids)) for ids in groups.values() for doc_id in ids}


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words(text)
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + size]) for start in starts}


def components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for left, right in edges:
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def near_copies(texts: Texts, size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component id."""
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    edges = []
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if overlap and 100 * overlap >= percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            edges.append((left, right))
    return {
        doc_id: (len(sets[doc_id]), root)
        for doc_id, root in components(sets, edges).items()
    }


def find_repeated_spans(
    texts: Texts, length: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each document's repeated spans and the bytes left after removing them."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        remaining = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        result[doc_id] = [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], remaining
    return result


def unigram_scores(
    train_texts: Texts, texts: Texts
) -> dict[int, tuple[int, int, float]]:
    """Return each document's token count, in-vocabulary count and smoothed log10 probability."""
    counts = Counter(
        token for text in train_texts.values() for token in [*words(text), None]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    result = {}
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in [*words(text), None]]
        score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        result[doc_id] = (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            score,
        )
    return result


def alignment_score(item, passage) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, left in enumerate(item):
        for j, right in enumerate(passage):
            diagonal = scores[i][j] + (2 if left == right else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    return max(map(max, scores))
