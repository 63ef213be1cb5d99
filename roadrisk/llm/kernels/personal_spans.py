"""PII detection for batches of texts, using validated regexes and a CRF over word shapes."""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadrisk.llm.kernels.arrays import find
from roadrisk.llm.kernels.crf import Chains, Crf, shift_tokens
from roadrisk.llm.kernels.tagging import spans_from_tags, tags_from_spans
from roadrisk.llm.kernels.words import Words

Span = dict[str, str | int]

# Bit flags for the character classes used in word shape features.
_LOWER, _UPPER, _DIGIT = 1, 2, 4
_CLASSES = np.array(
    [
        _DIGIT * (chr(byte) in string.digits)
        + _UPPER * (chr(byte) in string.ascii_uppercase)
        + _LOWER * (chr(byte) in string.ascii_lowercase or byte > 127)
        for byte in range(256)
    ],
    np.uint8,
)
# Minimum occurrences inside labeled spans for a word (e.g. a title) to get its own feature.
_NUM_CUE_WORDS = 20


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in match.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


class Pattern:
    """A regex whose leftmost, non-overlapping matches are filtered by a validator."""

    def __init__(self, regex: str, validator: Callable[[str], bool] = bool) -> None:
        self._check = validator
        self._anywhere = re.compile(regex)
        # Only search from the start of a leading `[...]+` run; retrying inside it is quadratic.
        leading_run = re.match(r"(\[[^]]+])\+", regex)
        self._from_run_start = re.compile(
            f"(?<!{leading_run[1]}){regex}" if leading_run else regex
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of each valid match."""
        pos = 0
        while match := self._anywhere.match(text, pos) or self._from_run_start.search(
            text, pos
        ):
            pos = match.end()
            if self._check(match[0]):
                yield match.span()


PATTERNS = {
    "email": Pattern(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": Pattern(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", _is_ip),
    "card": Pattern(r"[0-9]([ -]?[0-9])+", _is_card),
    "phone": Pattern(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}


@dataclass(frozen=True)
class PersonalDataModel:
    """A CRF tagger for the PII types in `kinds`, with sorted `cue_words` as lexical features."""

    tagger: Crf
    kinds: tuple[str, ...]
    cue_words: np.ndarray

    @classmethod
    def fit(cls, examples: pa.Table) -> "PersonalDataModel":
        """Train on a table with `text` and labeled `spans` columns."""
        labeled_kinds = pc.struct_field(
            pc.list_flatten(examples["spans"]), "kind"
        ).unique()
        kinds = tuple(dict.fromkeys([*PATTERNS, *sorted(labeled_kinds.to_pylist())]))
        words = Words.with_marks(examples["text"])
        tags = tags_from_spans(words, examples["spans"], kinds)
        is_word = (_CLASSES[words.data[words.starts]] & (_LOWER | _UPPER)) > 0
        word_prefixes, counts = np.unique(
            words.heads()[is_word & (tags > 0)], return_counts=True
        )
        cue_words = word_prefixes[counts >= _NUM_CUE_WORDS]
        return cls(
            Crf.fit(_build_feature_chains(words, cue_words), tags, len(kinds) + 1),
            kinds,
            cue_words,
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex and model spans, keeping the regex match for duplicates."""
        words = Words.with_marks(texts)
        tags = self.tagger.viterbi(_build_feature_chains(words, self.cue_words))
        model_spans = spans_from_tags(words, tags, self.kinds).to_pylist()
        detections = [
            {tuple(span.values()): "model" for span in spans} for spans in model_spans
        ]
        for row in np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]")):
            text = texts[row].as_py()
            for kind, pattern in PATTERNS.items():
                detections[row] |= {
                    (kind, *span): "pattern" for span in pattern.spans(text)
                }
        return [
            [
                {
                    "kind": kind,
                    "start": start,
                    "end": end,
                    "found_by": spans[kind, start, end],
                }
                for kind, start, end in sorted(
                    spans, key=lambda s: (self.kinds.index(s[0]), s)
                )
            ]
            for spans in detections
        ]


def redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span, or group of overlapping spans, with a placeholder such as `[EMAIL]`."""
    parts, pos = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= pos:
            parts += text[pos : span["start"]], f"[{span['kind'].upper()}]"
        pos = max(pos, span["end"])
    return "".join([*parts, text[pos:]])


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each token's shape in 16 bits.

    A shape holds the byte value for punctuation, or the character classes and length for a word,
    plus whether the token is directly adjacent to its neighbor on each side.
    """
    classes = _CLASSES[words.data]
    lengths = words.ends - words.starts
    class_flags = np.bitwise_or.reduceat(classes, words.starts).astype(np.int64)
    first_class = classes[words.starts].astype(np.int64)
    # Exact length is informative for numbers, but much less so for words.
    length_bucket = np.where(class_flags & _DIGIT, np.minimum(lengths, 21), lengths > 1)
    low_byte = np.where(first_class == 0, words.data[words.starts], length_bucket)
    is_adjacent = np.append(words.starts, -1) == np.append(-2, words.ends)
    is_adjacent[words.offsets] = False
    shapes = (
        low_byte
        | class_flags << 8
        | first_class << 11
        | is_adjacent[:-1] * 2**14
        | is_adjacent[1:] * 2**15
    )
    return shapes.astype(np.uint64)


def _build_feature_chains(words: Words, cue_words: np.ndarray) -> Chains:
    shapes = _word_shapes(words)
    cue_ids = (find(cue_words, words.heads()) + 1).astype(np.uint64)
    context_shapes = [
        shift_tokens(shapes, words.offsets, step) for step in range(-2, 3)
    ]
    trigrams = [
        a << 32 | b << 16 | c
        for a, b, c in zip(context_shapes, context_shapes[1:], context_shapes[2:])
    ]
    cue_features = [
        shift_tokens(cue_ids, words.offsets, step) << 16 | shapes
        for step in range(-3, 3)
    ]
    return Chains.of([shapes, *trigrams, *cue_features], words.offsets)
