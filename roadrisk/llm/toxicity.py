"""Score documents for toxicity with a conditional random field (CRF) that tags toxic spans."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadrisk.llm.corpus import (
    bounded_sample,
    broadcast,
    doc_id,
    apply_text_kernel,
    split_batch,
    valid_utf8_text,
    materialize_and_clean_shuffles,
)
from roadrisk.llm.kernels import toxic_words
from roadrisk.llm.kernels.arrays import Batches
from roadrisk.llm.kernels.crf import Crf
from roadrisk.llm.kernels.tagging import tags_from_spans
from roadrisk.llm.kernels.toxic_words import ToxicityModel
from roadrisk.llm.kernels.words import Words
from roadrisk.llm.labelled import (
    EXAMPLE_SCHEMA,
    MAX_EXAMPLE_CHARS,
    MAX_EXAMPLES,
    SPANS_SCHEMA,
    sample_training_examples,
)

MAX_DOCUMENTS = 20_000
THRESHOLD = 0.5

# Assumed ratio of a toxic word's frequency in toxic documents to its frequency in clean ones.
_TOXIC_LIFT = 100
_ASSESSMENT_SCHEMA = (
    f"score double, evidence double, n_words bigint, spans {SPANS_SCHEMA}"
)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Fit a model from document-level `labels` (doc_id, toxic), using only the labelled texts.

    A deterministic sample of at most `max_documents` labelled rows is used to derive token labels
    for the tagger and then to calibrate the score. Label rows containing nulls are ignored. Texts
    are deduplicated and count as toxic if any of their labels is toxic. With no toxic examples,
    every text gets a low score.
    """
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") > 0).alias("is_toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
    sampled_labels = bounded_sample(
        doc_labels, F.xxhash64("doc_id"), max_documents, doc_labels.count()
    )
    texts = docs.select(doc_id(), valid_utf8_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = materialize_and_clean_shuffles(
        texts.groupBy("text").agg(F.max("is_toxic").alias("is_toxic"))
    )

    model = fit_tagger(label_tokens(sample))
    scored = sample.select(
        "is_toxic",
        "text",
        _build_assessment_column(docs.sparkSession, model).alias("of"),
    )
    calibration_data = scored.select(
        F.xxhash64("text").alias("draw"), "is_toxic", "of.*"
    ).drop("spans")
    return model.calibrated(
        calibration_data.orderBy("draw").limit(max_documents).toArrow()
    )


def label_tokens(sample: DataFrame) -> DataFrame:
    """Derive excerpts with weakly labelled toxic `spans` from document-level labels.

    A token in a toxic text is labelled if the token or one of its stems is significantly
    associated with toxic texts. A passage repeated across many texts counts as one observation.
    """
    significant_cues = _select_significant_cues(sample)

    def extract_excerpts(batches: Batches) -> Batches:
        for rows in (chunk for batch in batches for chunk in split_batch(batch)):
            yield toxic_words.extract_excerpts(
                rows["text"], np.asarray(rows["is_toxic"]), significant_cues
            )

    return sample.mapInArrow(extract_excerpts, EXAMPLE_SCHEMA)


def fit_tagger(
    examples: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_EXAMPLE_CHARS,
) -> ToxicityModel:
    """Fit the CRF on a bounded sample of short texts annotated with `spans` of kind `toxic`."""
    sample = sample_training_examples(examples, max_examples, max_chars)
    words = Words.folded(sample["text"])
    tags = tags_from_spans(words, sample["spans"], toxic_words.KINDS)
    return ToxicityModel(
        Crf.fit(toxic_words.build_feature_chains(words), tags, tag_count=2)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1 and the toxic `spans` per row, without a shuffle.

    The forward-backward algorithm over the whole text gives each word's probability of being
    toxic. Spans are runs of words with probability above 0.5. `evidence` is the sum of squared
    probabilities, and the score is computed from `evidence` and `n_words`. Null or empty text is
    scored with zero evidence. Duplicate rows and null ids are scored like any other row.
    """
    assessment = _build_assessment_column(docs.sparkSession, model)
    return docs.select(doc_id(), assessment.alias("of")).select("doc_id", "of.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, preserving all columns."""
    return docs.filter(
        _build_assessment_column(docs.sparkSession, model).score < threshold
    )


def _build_assessment_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = broadcast(spark, model)
    return apply_text_kernel(
        lambda texts: broadcast_model.value.assess(texts), _ASSESSMENT_SCHEMA
    )


def _select_significant_cues(sample: DataFrame) -> np.ndarray:
    """Return the cues that pass a likelihood-ratio test, corrected for multiple comparisons."""

    def count_cues(batches: Batches) -> Batches:
        for rows in (chunk for batch in batches for chunk in split_batch(batch)):
            yield toxic_words.count_cues(rows["text"], np.asarray(rows["is_toxic"]))

    toxic_sum = F.sum("toxic").alias("toxic")
    clean_sum = F.sum("clean").alias("clean")
    counts = materialize_and_clean_shuffles(
        sample.mapInArrow(
            count_cues, "cue bigint, toxic bigint, clean bigint, contexts bigint"
        )
        .groupBy("cue")
        .agg(toxic_sum, clean_sum, F.bit_count(F.bit_or("contexts")).alias("contexts"))
    )
    totals = counts.agg(
        toxic_sum, clean_sum, F.count_if(F.col("contexts") > 2).alias("tested")
    ).first()
    if not totals.tested:
        return np.empty(0, np.uint64)
    toxic_fraction = totals.toxic / (totals.toxic + totals.clean)
    log_normalizer = math.log(1 + (_TOXIC_LIFT - 1) * toxic_fraction)
    # The 64-bit context bitmap only estimates distinct counts well while less than half full.
    support = F.when(F.col("contexts") < 32, F.col("contexts")).otherwise(
        F.col("toxic")
    )
    log_ratio = (
        support * math.log(_TOXIC_LIFT) - (support + F.col("clean")) * log_normalizer
    )
    significant_cues = counts.filter(
        (support > 2) & (log_ratio >= math.log(totals.tested))
    )
    return np.sort(
        significant_cues.select("cue").toArrow()["cue"].to_numpy().view(np.uint64)
    )
