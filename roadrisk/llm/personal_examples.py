"""Synthetic training data to bootstrap the PII tagger when no labelled data is available.

Examples are built by inserting fake PII values and hard negatives into excerpts of the user's corpus.
"""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.corpus import bounded_sample, valid_utf8_text
from roadrisk.llm.labelled import EXAMPLE_SCHEMA

# Value templates for each PII kind. `#` is a digit; see `_fill_placeholder` for other placeholders.
PII_TEMPLATES = {
    "email": (
        "<word>@<word>.<domain>",
        "<word>.<word>@<word>.<domain>",
        "<Word>.<number>@<word>#.<word>.<domain>",
        "<word>.<number>@<word>#.<word>.<domain>",
        "<word>_<word>##@<word>-<word>.<domain>",
        "<word> [at] <word> [dot] <domain>",
        "<word>(at)<word>.<domain>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>:<hex>",
    ),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ),
    "national_id": ("###-##-####",),
    "name": ("<title>. <Word> <Word>",),
    "address": ("<number> <Word> <street>",),
}
HARD_NEGATIVE_TEMPLATES = (
    "<number>",
    "<number> <number> <number> <number>",
    "<number> <Word> <Word>",
    "<Word>. <Word> <Word>",
    "<word>.<word>",
    "<word>.<domain>",
    "####-##-##",
    "####-####",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "$<number>.##",
    "#,###,###",
    "+<number>%",
    "(<number>)",
    "#.<byte>.#",
    "https://www.<word>.<domain>/<word>",
    '<word> = "<hex><hex><hex><hex><hex><hex>"',
    "@<word>",
)
_PLACEHOLDER_CHOICES = {
    "<domain>": ("com", "org", "net", "edu", "info"),
    "<title>": ("Mr", "Mrs", "Ms", "Dr", "Prof"),
    "<street>": ("Street", "Avenue", "Road", "Lane", "Drive"),
}
_FALLBACK_SENTENCE = (
    "Please write to us, or call before noon. We will answer as soon as we can."
)
_EXCERPT_CHARS = 160


def generate_synthetic_examples(
    docs: DataFrame, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and `spans` from up to `count` excerpts with no digit or `@`."""
    excerpt = F.substring(valid_utf8_text(), 1, _EXCERPT_CHARS).alias("text")
    clean_excerpts = docs.select(excerpt).filter(~F.col("text").rlike("[0-9@]"))
    sample_key = F.xxhash64(F.lit(seed), "text")
    sampled = bounded_sample(clean_excerpts.distinct(), sample_key, count, docs.count())
    base_texts = [_FALLBACK_SENTENCE, *(row.text for row in sampled.collect())]
    rng = random.Random(seed)
    rows = [
        _generate_example(base_texts[n % len(base_texts)], rng) for n in range(count)
    ]
    return docs.sparkSession.createDataFrame(rows, EXAMPLE_SCHEMA)


def _generate_example(
    base_text: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = [(None, word) for word in base_text.split(" ")]
    for kind in (rng.choice(list(PII_TEMPLATES)), None, None):
        template = rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES))
        value = re.sub(
            r"#|<\w+>", lambda match: _fill_placeholder(match[0], rng), template
        )
        parts.insert(rng.randint(0, len(parts)), (kind, value))
    text, spans = "", []
    for kind, part in parts:
        if kind:
            spans.append((kind, len(text), len(text) + len(part)))
            part += rng.choice(("", "", "", ".", ","))
        text += part + " "
    return text, spans


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder in ("<word>", "<Word>"):
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return word.title() if placeholder.istitle() else word
    if placeholder == "<hex>":
        return f"{rng.getrandbits(16):04x}"
    if placeholder in _PLACEHOLDER_CHOICES:
        return rng.choice(_PLACEHOLDER_CHOICES[placeholder])
    upper_bounds = {"#": 10, "<byte>": 256, "<number>": 10 ** rng.randint(1, 6)}
    return str(rng.randrange(upper_bounds[placeholder]))
