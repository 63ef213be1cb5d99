"""Detect credentials in text using only built-in column functions, without a shuffle."""

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.corpus import doc_id, valid_utf8_text


@dataclass(frozen=True)
class SecretPattern:
    """A regex that flags a secret when its capture `group` has at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule for runs of characters from `alphabet`.

    A run is flagged if any `window` consecutive characters have an entropy of at least `min_bits`
    bits per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 32, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# High-entropy false positives: words and compound identifiers, UUIDs, subresource integrity
# hashes, placeholders, and alphabet sequences.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-])++$",
    r"^[A-Z/_-]++$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|changeme|xxxxxx",
    r"(?i)abcdefgh|01234567",
)

_MATCHES_SCHEMA = "array<struct<value: string, start: bigint, end: bigint>>"

# Sums of c * log2(c) use fixed-point integers so rounding errors do not accumulate along a run.
_UNITS_PER_BIT = 10**12


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Return `doc_id` and the `spans` (kind, start, end, bits) of likely secrets for each row.

    Every leftmost, non-overlapping match of `patterns` produces a span. So does every maximal
    high-entropy run of a character class, unless it contains an `allow_list` match; `bits` is the
    run's maximum window entropy. Spans of different kinds may overlap. Offsets are in code points
    with an exclusive end. Spans are sorted by start, then by the order their kinds were given in.

    Null or empty text has no spans. Duplicate rows and null ids are scanned like any other row.
    """
    text = F.col("text")
    span_arrays = [_find_pattern_spans(text, pattern) for pattern in patterns]
    span_arrays += [
        _find_high_entropy_spans(text, char_class, allow_list) for char_class in classes
    ]
    # The sort is stable, so spans with the same start stay in the order of their kinds.
    spans = F.array_sort(
        F.concat(*span_arrays), lambda a, b: F.signum(a.start - b.start).cast("int")
    )
    return docs.select(doc_id(), valid_utf8_text()).select(
        "doc_id", spans.alias("spans")
    )


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a run's sliding windows.

    Each step adds one character and drops another, updating the sum of c * log2(c) incrementally
    from those two counts. Returns null if the run is shorter than `window`.
    """
    weights = [round(c * math.log2(c or 1) * _UNITS_PER_BIT) for c in range(window + 2)]
    weight_deltas = F.array(
        *(F.lit(b - a).cast("bigint") for a, b in zip(weights, weights[1:]))
    )

    def build_steps(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.struct(
                code.alias("enters"),
                F.coalesce(F.get(codes, i - window), F.lit(-1)).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )

    def slide_window(state: Column, step: Column) -> Column:
        added = F.get(weight_deltas, F.get(state.counts, step.enters))
        removed = F.coalesce(
            F.get(weight_deltas, F.get(state.counts, step.leaves) - 1), F.lit(0)
        )
        weight = state.weight + F.when(step.enters == step.leaves, 0).otherwise(
            added - removed
        )
        counts = F.transform(
            state.counts,
            lambda n, i: n
            + (i == step.enters).cast("int")
            - (i == step.leaves).cast("int"),
        )
        return build_state(
            counts, weight, F.when(step.full, F.least(state.lightest, weight))
        )

    def build_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        schema = "struct<counts: array<int>, weight: bigint, lightest: bigint>"
        return F.struct(counts, weight, min_weight).cast(schema)

    codes = F.transform(
        F.split(run, ""), lambda char: F.position(char, F.lit(alphabet)) - 1
    )
    return F.aggregate(
        _evaluate_once(codes, build_steps),
        build_state(F.array_repeat(F.lit(0), len(alphabet)), F.lit(0), F.lit(None)),
        slide_window,
        lambda state: math.log2(window) - state.lightest / (window * _UNITS_PER_BIT),
    )


def _find_pattern_spans(text: Column, rule: SecretPattern) -> Column:
    matches = F.filter(
        _find_matches(text, rule.pattern),
        lambda m: F.length(F.regexp_extract(m.value, rule.pattern, rule.group))
        >= rule.min_length,
    )
    return F.transform(
        matches, lambda match: _build_span(rule.kind, match, F.lit(None))
    )


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    runs = _find_matches(
        text, f"{_char_class_pattern(char_class.alphabet)}{{{char_class.window},}}"
    )
    if allow_list:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
        runs = F.filter(runs, lambda run: ~run.value.rlike(allow_regex))
    spans = F.transform(
        runs,
        lambda run: _build_span(
            char_class.kind,
            run,
            max_window_entropy(run.value, char_class.alphabet, char_class.window),
        ),
    )
    return F.filter(spans, lambda span: span.bits >= char_class.min_bits)


def _char_class_pattern(alphabet: str) -> str:
    """Build a regex character class for `alphabet` from ranges, which match faster than lists."""
    codes = set(map(ord, alphabet))
    range_starts = sorted(code for code in codes if code - 1 not in codes)
    range_ends = sorted(code for code in codes if code + 1 not in codes)
    return (
        "["
        + "".join(rf"\x{{{a:x}}}-\x{{{b:x}}}" for a, b in zip(range_starts, range_ends))
        + "]"
    )


def _build_span(kind: str, match: Column, bits: Column) -> Column:
    schema = "struct<kind: string, start: bigint, end: bigint, bits: double>"
    return F.struct(F.lit(kind), match.start, match.end, bits).cast(schema)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all regex matches, with offsets derived from the lengths of the gaps between them."""

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_sums(
            F.zip_with(gaps, values, lambda a, b: F.length(a) + F.length(b))
        )
        matches = F.zip_with(
            values, ends, lambda v, end: F.struct(v, end - F.length(v), end)
        )
        return (
            F.when(F.size(values) > 0, matches)
            .otherwise(F.array())
            .cast(_MATCHES_SCHEMA)
        )

    return _evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), with_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array.

    Works in blocks of sqrt(n) elements because each append copies the array.
    """

    def running_totals(block: Column, start: Column) -> Column:
        return F.aggregate(
            block,
            F.array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(numbers: Column) -> Column:
        block_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        starts = F.sequence(F.lit(1), F.size(numbers), block_size)
        return F.transform(starts, lambda start: F.slice(numbers, start, block_size))

    def scan_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(running_totals(block_sums, F.lit(0)), 1, F.size(blocks))
        parts = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(
                running_totals(block, offset), 2, F.size(block)
            ),
        )
        return F.flatten(parts)

    return _evaluate_once(_evaluate_once(numbers, split_into_blocks), scan_blocks)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is reused or used in a loop."""
    return F.transform(F.array(value), func)[0]
