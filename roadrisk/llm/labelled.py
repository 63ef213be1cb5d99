"""Schema and sampling for labelled tagger training data: a `text` and its `spans`."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.corpus import bounded_sample, valid_utf8_text
from roadrisk.sources.scratch import store_with

# Span offsets are 0-based code point positions with an exclusive end.
SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
EXAMPLE_SCHEMA = f"text string, spans {SPANS_SCHEMA}"

MAX_EXAMPLES = 20_000
MAX_EXAMPLE_CHARS = 1000


def sample_training_examples(
    examples: DataFrame, max_examples: int, max_chars: int
) -> pa.Table:
    """Sample up to `max_examples` distinct examples of at most `max_chars` characters.

    The order is pseudorandom but deterministic. Null spans and spans with a null field are ignored.
    """
    valid_spans = F.filter(
        "spans", lambda s: s.kind.isNotNull() & (s.start < s.end)
    ).alias("spans")
    short_examples = examples.select(valid_utf8_text(), valid_spans).filter(
        F.length("text") <= max_chars
    )
    short_examples, count = store_with(short_examples.distinct(), F.count("*"))
    return bounded_sample(
        short_examples, F.xxhash64("text", "spans"), max_examples, count
    ).toArrow()
