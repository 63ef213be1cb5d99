"""Personal data (PII) detection and masking with a conditional random field over word shapes."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roadrisk.llm.corpus import broadcast, doc_id, apply_text_kernel
from roadrisk.llm.kernels.personal_spans import PersonalDataModel, redact_spans
from roadrisk.llm.labelled import (
    MAX_EXAMPLE_CHARS,
    MAX_EXAMPLES,
    sample_training_examples,
)

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, found_by: string>>"
)


def fit_personal_data(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> PersonalDataModel:
    """Train on a bounded sample of short texts labelled with `spans` (kind, start, end).

    Any span kinds are accepted. Without examples the tagger finds nothing and only patterns apply.
    """
    return PersonalDataModel.fit(
        sample_training_examples(examples, max_examples, max_chars)
    )


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (kind, start, end, found_by), without a shuffle.

    Email addresses, IP addresses, card numbers and phone numbers that match a `pattern` and pass
    validation are always reported. The `model` adds spans from Viterbi decoding of the whole text,
    which may overlap the pattern matches. Offsets are in code points with an exclusive end. Spans
    are ordered by kind (those four, then the others by name) and start.

    A null or empty text has no spans. Duplicate rows and null ids are treated like any other row.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    spans_type = to_arrow_type(DataType.fromDDL(_SPANS_SCHEMA))
    spans_col = apply_text_kernel(
        lambda texts: pa.array(broadcast_model.value.find(texts), spans_type),
        _SPANS_SCHEMA,
    )
    return docs.select(doc_id(), spans_col.alias("spans"))


def mask_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder, preserving all rows, columns and nulls."""
    broadcast_model = broadcast(docs.sparkSession, model)

    def mask(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, broadcast_model.value.find(texts))
        redacted = [
            redact_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(apply_text_kernel(mask, "string"), "text")
    )
