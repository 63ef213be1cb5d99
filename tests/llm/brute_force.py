"""Pure-Python reference implementations of the corpus operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def split_words(text):
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def make_shingles(words, shingle_size=5):
    return {
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size, 0) + 1)
    } - {()}


def cluster_by_jaccard(docs, shingle_size=5, threshold_pct=80):
    """Return each document's ID, shingle count, lowest ID in its cluster and neighbour count."""
    shingle_sets = [
        make_shingles(split_words((text or "").translate(_LOWER_ASCII)), shingle_size)
        for _, text in docs
    ]
    neighbours = defaultdict(list)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if 0 < 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b)):
                if (100 + threshold_pct) * len(a & b) >= threshold_pct * (
                    len(a) + len(b)
                ):
                    neighbours[i].append(j)
                    neighbours[j].append(i)
    result = []
    for i, (doc_id, _) in enumerate(docs):
        component = {i}
        while frontier := {k for j in component for k in neighbours[j]} - component:
            component |= frontier
        cluster_id = min({docs[j][0] for j in component} - {None}, default=None)
        result.append((doc_id, len(shingle_sets[i]), cluster_id, len(neighbours[i])))
    return result


def find_repeated_spans(sequences, window_size, keep_first=False):
    """Yield each sequence's maximal spans of duplicate windows.

    With `keep_first`, the first occurrence of a window does not count as a duplicate.
    """

    def sliding_windows(sequence):
        return (
            sequence[i : i + window_size]
            for i in range(len(sequence) - window_size + 1)
        )

    counts = Counter(hash(w) for seq in sequences for w in sliding_windows(seq))
    seen = set()
    for sequence in sequences:
        spans = []
        for offset, window_hash in enumerate(map(hash, sliding_windows(sequence))):
            if counts[window_hash] > 1 and (window_hash in seen or not keep_first):
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + window_size))
            if keep_first:
                seen.add(window_hash)
        yield tuple(spans)


def remove_spans(sequence, spans):
    """Return the sequence with the given spans removed."""
    for start, end in reversed(spans):
        sequence = sequence[:start] + sequence[end:]
    return sequence


def find_contamination(docs, benchmark_items, threshold_pct=80):
    """Return (doc ID, item ID, shared shingle count, item shingle count) for contaminated pairs."""

    def make_normalized_shingles(text):
        return make_shingles(
            tuple(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))
        )

    shingled_items = [
        (item_id, make_normalized_shingles(text))
        for item_id, text in set(benchmark_items)
    ]
    return [
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, make_normalized_shingles(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and 100 * len(item_shingles & doc_shingles)
        >= threshold_pct * len(item_shingles)
    ]


def find_pii_matches(text):
    def extract_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def luhn_checksum(digits):
        return (
            sum(
                d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                for i, d in enumerate(digits[::-1])
            )
            % 10
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 12 < len(extract_digits(m)) < 20
            and not luhn_checksum(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_matches(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
