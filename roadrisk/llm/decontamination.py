"""Detect benchmark contamination in documents using size-partitioned MinHash."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.corpus import (
    broadcast,
    doc_id,
    apply_text_kernel,
    valid_utf8_text,
    row_key,
)
from roadrisk.llm.kernels.containment import ContainmentIndex

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, shared_shingles: bigint, item_shingles: bigint>>"
)


@dataclass(frozen=True)
class LeakRules:
    """Settings for benchmark leak detection.

    An item has leaked into a document that contains at least `min_percent` of its distinct
    shingles. Matching ignores case and punctuation. An item shorter than `shingle_words` words
    matches only a document consisting of exactly those words, and an item with no words never
    matches. Signatures are sized for a worst-case false negative rate of about `miss_rate`. The
    benchmark is indexed and broadcast in blocks of about `block_bytes` of text, each of which
    requires one scan of the corpus.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-9
    block_bytes: int = 8 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return a (`doc_id`, `item_id`) row for each leak, without shuffling the corpus.

    Candidates are generated from signatures; `shared_shingles`, `item_shingles` and their ratio
    `containment` are then computed exactly against the full document, regardless of its length.
    `benchmark` must have `item_id` and `text` columns and is deduplicated. Duplicate documents
    produce duplicate rows, null ids are preserved, and null or empty texts never match.
    """
    leak_dfs = [
        docs.select(doc_id(), F.inline(leaks))
        for leaks in _iter_leak_columns(benchmark, rules)
    ]
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return reduce(DataFrame.union, leak_dfs).withColumn("containment", containment)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents that `find_leaks` would flag, preserving all columns of `docs`."""
    first_leak_col, *other_leak_cols = _iter_leak_columns(benchmark, rules)
    clean_docs = docs.filter(F.size(first_leak_col) == 0)
    if not other_leak_cols:
        return clean_docs
    leaked_key_dfs = [
        docs.filter(F.size(leaks) > 0).select(row_key()) for leaks in other_leak_cols
    ]
    keyed = clean_docs.select(row_key(), F.struct("*").alias("row"))
    return keyed.join(
        reduce(DataFrame.union, leaked_key_dfs), "row_key", "anti"
    ).select("row.*")


def _iter_leak_columns(benchmark: DataFrame, rules: LeakRules) -> Iterator[Column]:
    """Yield one array column per benchmark block, listing the items found in each row's text."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text()
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / rules.block_bytes)
    for block_id in range(num_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        )
        yield _build_leak_column(block_items, rules)


def _build_leak_column(items: DataFrame, rules: LeakRules) -> Column:
    index = broadcast(
        items.sparkSession,
        ContainmentIndex(
            items.toArrow(), rules.shingle_words, rules.min_percent, rules.miss_rate
        ),
    )
    return apply_text_kernel(lambda texts: index.value.search(texts), _LEAKS_SCHEMA)
