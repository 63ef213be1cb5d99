"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus and prune texts with too many unique shingles to match any other.
2. Deduplicate identical sets and group highly similar ones into bounded-size clusters (families).
3. Merge tight families with the same pivot into one cluster of unbounded size (a clan), in which
   every pair of sets is linked. Every other family forms its own clan.
4. Build an inverted index of clan prefixes and probe its posting lists block by block, with
   positional filtering.
5. When the pivots of two clans prove that all their sets are linked, only count those links.
6. Compare the remaining candidate family pairs through their pivots. Each task emits only a
   spanning subset of the links, along with each member's link count.
"""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roadrisk.llm.corpus import (
    row_key,
    materialize_and_clean_shuffles,
    get_shuffle_partitions,
)
from roadrisk.llm.kernels import set_relations
from roadrisk.llm.kernels.arrays import (
    Batches,
    find,
    lengths_to_offsets,
    pack_binary,
    offsets_to_row_indices,
    build_struct_list_array,
    rebatch_by_key,
)
from roadrisk.llm.kernels.set_relations import PivotDeltas
from roadrisk.llm.kernels.words import Words, mix64, shingle_sets
from roadrisk.llm.shards import SHARD_BYTES, FrequencyLookup, Shards
from roadrisk.operators.graph.components import connected_components
from roadrisk.operators.joins import skewed_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80
MAX_FAMILY_SIZE = 1024

_ENTRY_BATCH_SIZE = 100_000
_FAMILY_BATCH_SIZE = 128
_SET_SCHEMA = """doc_id bigint, row_key string, n_shingles bigint, signature binary, kin bigint,
    branch bigint, shingles binary"""
_MEMBERS_SCHEMA = """array<struct<signature: binary, first_id: bigint, copies: bigint, size: bigint,
    changes: binary>>"""
_ENTRIES_SCHEMA = "array<struct<shingle: bigint, size: bigint, reach: bigint>>"
_FAMILY_SCHEMA = f"""family bigint, pivot binary, is_tight boolean, demand bigint, members {_MEMBERS_SCHEMA},
    entries {_ENTRIES_SCHEMA}"""


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    shard_bytes: int = SHARD_BYTES,
    family_size: int = MAX_FAMILY_SIZE,
) -> DataFrame:
    """Link rows whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than `shingle_words`
    words is a single shingle. A null or blank text has no shingles and is never linked.

    Each output row has `doc_id`, `n_shingles`, `component_id` (the lowest id in its connected
    component), `n_links` (the number of other rows it links to) and `row_key`. Duplicate rows link
    to each other. Null ids are ignored when choosing `component_id`. Exact duplicates cost no more
    than other rows, nor do near duplicates so close to one text that they must all link. For less
    similar near duplicates, the cost grows with their count times their group size, and the work is
    distributed across tasks by family.
    """

    def compute_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(
            Words.between_blanks(pc.ascii_lower(rows["text"])), shingle_words
        )

    sets = materialize_and_clean_shuffles(
        Shards(docs, shard_bytes).map_with_census(
            lambda rows: compute_shingles(rows)[0],
            lambda rows, lookup: _build_set_table(
                rows, *compute_shingles(rows), lookup, min_percent
            ),
            _SET_SCHEMA,
        )
    )
    families = materialize_and_clean_shuffles(
        _group_into_families(sets, min_percent, family_size)
    )
    links = materialize_and_clean_shuffles(_find_links(families, min_percent))
    return skewed_join(
        sets, _assign_components(families, links), ["signature"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the rows with the lowest id in each `jaccard_join` component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are kept only if every id
    in their component is null.
    """
    components = jaccard_join(docs, shingle_words, min_percent)
    duplicate_keys = components.filter(
        ~F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select("row_key")
    retained = docs.select(row_key(), F.struct("*").alias("row")).join(
        duplicate_keys, "row_key", "anti"
    )
    return retained.dropDuplicates(["row_key"]).select("row.*")


def _build_set_table(
    rows: pa.Table,
    shingles: np.ndarray,
    offsets: np.ndarray,
    lookup: FrequencyLookup,
    min_percent: int,
) -> pa.Table:
    """Compute each row's 128-bit `signature` and, if it can link at all, its shared `shingles`.

    `kin` and `branch` are two MinHashes of the shared shingles, used to co-locate similar sets.
    `kin` ignores a set's unusually rare shingles, so an edit does not separate it from similar sets.
    """
    sizes = np.diff(offsets)
    row_indices = offsets_to_row_indices(offsets)
    frequencies = lookup(shingles)
    n_shared = np.bincount(row_indices[frequencies > 1], minlength=sizes.size)
    can_link = set_relations.prefix_lengths(n_shared, sizes, min_percent) > 0
    shared_indices = np.flatnonzero(can_link[row_indices] & (frequencies > 1))
    shared_indices = shared_indices[
        np.argsort(
            row_indices[shared_indices] << 32 | frequencies[shared_indices],
            kind="stable",
        )
    ]
    hash_sums = np.zeros((2, sizes.size), np.uint64)
    minhashes = np.full((2, sizes.size), np.iinfo(np.int64).max)
    shared_offsets = lengths_to_offsets(n_shared * can_link)
    median_indices = shared_indices[
        ((shared_offsets[:-1] + shared_offsets[1:]) // 2)[row_indices[shared_indices]]
    ]
    frequent_indices = shared_indices[
        2 * frequencies[shared_indices] >= frequencies[median_indices]
    ]
    for hash_sum, minhash, hashes, indices in zip(
        hash_sums,
        minhashes,
        (shingles, mix64(shingles)),
        (frequent_indices, shared_indices),
    ):
        np.add.at(hash_sum, row_indices, hashes)
        np.minimum.at(minhash, row_indices[indices], hashes[indices].view(np.int64))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "row_key": rows["row_key"],
            "n_shingles": sizes,
            "signature": pack_binary(hash_sums.T, np.arange(offsets.size)),
            "kin": minhashes[0],
            "branch": minhashes[1],
            "shingles": pack_binary(shingles[shared_indices], shared_offsets),
        }
    )


def _group_into_families(
    sets: DataFrame, min_percent: int, family_size: int
) -> DataFrame:
    """Group the distinct linkable sets into families, with consecutive member ids from `family`.

    A tight family's `clan` is a negative hash of its `pivot` and maximum `demand`.
    Any other family uses its own id as its `clan`.
    """
    members_type = to_arrow_type(DataType.fromDDL(_MEMBERS_SCHEMA))

    def build_family_batches(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        families = set_relations.build_families(rows, min_percent, family_size)
        family_ids = [TaskContext.get().partitionId() << 33]
        while chunk := list(islice(families, _FAMILY_BATCH_SIZE)):
            family_ids = family_ids[-1] + lengths_to_offsets(
                [len(family.members) for family in chunk]
            )
            entries = [family.index_entries() for family in chunk]
            fields = dict(
                zip(("shingle", "size", "reach"), np.concatenate(entries, axis=1))
            )
            yield pa.record_batch(
                {
                    "family": family_ids[:-1],
                    "pivot": [family.pivot.tobytes() for family in chunk],
                    "is_tight": [family.is_tight for family in chunk],
                    "demand": [max(family.demands(min_percent)) for family in chunk],
                    "members": pa.array(
                        [family.members for family in chunk], members_type
                    ),
                    "entries": build_struct_list_array(
                        lengths_to_offsets([e.shape[1] for e in entries]), **fields
                    ),
                }
            )

    first_values = [F.first(name).alias(name) for name in ("kin", "branch", "shingles")]
    distinct_sets = (
        sets.filter(F.length("shingles") > 0)
        .groupBy("signature", F.col("n_shingles").alias("size"))
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *first_values,
        )
    )
    sorted_sets = distinct_sets.hint("rebalance", "kin").sortWithinPartitions(
        "kin", "branch", "signature"
    )
    tight_clan_id = F.when(
        F.col("is_tight"), F.xxhash64("pivot", "demand").bitwiseOR(-(2**63))
    )
    families = sorted_sets.mapInArrow(build_family_batches, _FAMILY_SCHEMA)
    return families.withColumn("clan", F.coalesce(tight_clan_id, "family")).drop(
        "is_tight"
    )


def _generate_candidate_pairs(entries: Batches) -> Batches:
    """Yield the pairs of clans that have matching index entries."""
    for postings in rebatch_by_key(entries, "shingle", _ENTRY_BATCH_SIZE):
        clan_ids, clan_indices = np.unique(
            postings["clan"].to_numpy(), return_inverse=True
        )
        columns = (postings[name].to_numpy() for name in ("shingle", "size", "reach"))
        pairs = np.empty(0, np.int64)
        for entry_pairs in set_relations.find_candidate_entry_pairs(*columns):
            low, high = np.sort(clan_indices[entry_pairs], axis=0)
            pairs = np.union1d(pairs, low * clan_ids.size + high)
        yield pa.record_batch(
            {
                "a": clan_ids[pairs // clan_ids.size],
                "b": clan_ids[pairs % clan_ids.size],
            }
        )


def _find_links(families: DataFrame, min_percent: int) -> DataFrame:
    """Return rows of a linked `member`, a member connected to it (`piece`) and a partial `links` count."""
    clans = _summarize_clans(families)
    candidate_pairs = materialize_and_clean_shuffles(
        _find_candidate_clan_pairs(families)
    )
    fully_linked_pairs = materialize_and_clean_shuffles(
        _find_fully_linked_pairs(
            candidate_pairs.filter(_is_tight("a")), clans, min_percent
        )
    )
    unverified_pairs = candidate_pairs.join(
        fully_linked_pairs.select("a", "b"), ["a", "b"], "anti"
    )
    verified_links = _verify_candidate_links(
        families, _family_pairs(unverified_pairs, families), min_percent
    )
    return verified_links.union(
        _build_guaranteed_links(families, clans, fully_linked_pairs)
    )


def _is_tight(clan_col: str) -> Column:
    return F.col(clan_col) < 0


def _aggregate_by_clan(
    df: DataFrame, key: list[str], **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Aggregate each tight clan's rows by `key`. Other clans have one family and skip the shuffle."""
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    tight_clans = df.filter(_is_tight("clan")).groupBy("clan", *key).agg(*agg_exprs)
    return tight_clans.union(df.filter(~_is_tight("clan")).select(tight_clans.columns))


def _summarize_clans(families: DataFrame) -> DataFrame:
    """Return each `clan` with its `pivot`, maximum `demand`, first `family` and number of `rows`."""
    row_count = F.aggregate(
        "members.copies", F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    with_row_counts = families.withColumn("rows", row_count)
    return _aggregate_by_clan(
        with_row_counts, [], pivot=F.first, demand=F.max, family=F.min, rows=F.sum
    )


def _find_candidate_clan_pairs(families: DataFrame) -> DataFrame:
    """Return the clan pairs `a` < `b` that may be linked."""
    entries = families.select("clan", F.inline("entries"))
    return (
        _aggregate_by_clan(entries, ["shingle"], size=F.min, reach=F.max)
        .repartition("shingle")
        .sortWithinPartitions("shingle", "size", F.desc("reach"))
        .mapInArrow(_generate_candidate_pairs, "a bigint, b bigint")
        .distinct()
    )


def _find_fully_linked_pairs(
    meetings: DataFrame, clans: DataFrame, min_percent: int
) -> DataFrame:
    """Return the candidate pairs whose sets must all link, with each side's `family` and `rows`."""

    @F.arrow_udf("bigint")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        pivots = (
            (np.frombuffer(pivot.as_py(), np.int64) for pivot in side)
            for side in (left, right)
        )
        return pa.array([(find(a, b) >= 0).sum() for a, b in zip(*pivots)], pa.int64())

    for join_key in "ab":
        prefixed_clans = clans.toDF(
            join_key, *(f"{join_key}_{name}" for name in clans.columns[1:])
        )
        meetings = skewed_join(meetings, prefixed_clans, [join_key])
    scaled_overlap = (100 + min_percent) * overlap("a_pivot", "b_pivot")
    fully_linked_pairs = meetings.filter(
        F.col("a_demand") + F.col("b_demand") <= scaled_overlap
    )
    return fully_linked_pairs.select(
        "a", "a_family", "a_rows", "b", "b_family", "b_rows"
    )


def _build_guaranteed_links(
    families: DataFrame, clans: DataFrame, fully_linked_pairs: DataFrame
) -> DataFrame:
    """Build `_find_links` rows for tight clans and fully linked pairs: one per member and one per pair."""
    intra_clan = clans.filter(_is_tight("clan")).select("clan", "family", "rows")
    inter_clan = fully_linked_pairs.selectExpr(
        "stack(2, a, a_family, b_rows, b, b_family, a_rows)"
    )
    agg_exprs = F.min("family").alias("piece"), F.sum("rows").alias("rows")
    linked_families = skewed_join(
        families, intra_clan.union(inter_clan).groupBy("clan").agg(*agg_exprs), ["clan"]
    )
    members = linked_families.select(
        "clan", "family", "piece", "rows", F.posexplode("members.copies")
    )
    own_copies = F.when(_is_tight("clan"), F.col("col")).otherwise(0)
    link_counts = members.select(
        F.col("family") + F.col("pos"), "piece", F.col("rows") - own_copies
    )
    return link_counts.union(
        fully_linked_pairs.select("a_family", "b_family", F.lit(0))
    )


def _family_pairs(meetings: DataFrame, families: DataFrame) -> DataFrame:
    """Expand candidate clan pairs into candidate family pairs."""
    tight_families = families.filter(_is_tight("clan")).select("clan", "family")
    for join_key in "ab":
        meetings = (
            meetings.join(tight_families.toDF(join_key, "family"), join_key, "left")
            .withColumn(join_key, F.coalesce("family", join_key))
            .drop("family")
            # Pairs are small but expensive to process, so keep AQE from coalescing these partitions.
            .repartition(get_shuffle_partitions(families.sparkSession), "a", "b")
        )
    return meetings


def _verify_candidate_links(
    families: DataFrame, meetings: DataFrame, min_percent: int
) -> DataFrame:
    """Compute `_find_links` rows between candidate family pairs and within non-tight families."""
    member_fields = (
        F.col("members")[name].alias(name) for name in ("changes", "size", "copies")
    )
    family_struct = F.struct("family", "pivot", *member_fields)
    for join_key, side in (("a", "left"), ("b", "right")):
        keyed_families = families.select(
            F.col("family").alias(join_key), family_struct.alias(side)
        )
        meetings = skewed_join(meetings, keyed_families, [join_key])
    non_tight_families = families.filter(~_is_tight("clan") & (F.size("members") > 1))
    self_pairs = non_tight_families.select(family_struct.alias("left"), F.lit(None))

    def compare_pairs(batches: Batches) -> Batches:
        for batch in batches:
            family_pairs = zip(batch["left"], batch["right"])
            results = [
                _compare_families(a.as_py(), b.as_py(), min_percent)
                for a, b in family_pairs
            ]
            columns = np.hstack([np.empty((3, 0), np.int64), *results])
            yield pa.record_batch(list(columns), ["member", "piece", "links"])

    pairs = self_pairs.toDF("left", "right").union(meetings.select("left", "right"))
    return pairs.mapInArrow(compare_pairs, "member bigint, piece bigint, links bigint")


def _compare_families(left: dict, right: dict | None, min_percent: int) -> np.ndarray:
    """Compute the `_find_links` columns between two families, or within `left` if `right` is None."""
    sides = left, right or left
    overlaps = set_relations.overlaps(
        *(PivotDeltas(side["pivot"], side["changes"]) for side in sides)
    )
    is_linked = (100 + min_percent) * overlaps >= min_percent * np.add.outer(
        *(side["size"] for side in sides)
    )
    if right:
        link_counts = is_linked @ right["copies"], left["copies"] @ is_linked
    else:
        np.fill_diagonal(is_linked, True)
        link_counts = (is_linked @ left["copies"] - left["copies"],)
    results = [
        np.stack(
            [side["family"] + np.arange(counts.size), left["family"] + labels, counts]
        )
        for side, labels, counts in zip(
            sides, set_relations.label_bipartite_components(is_linked), link_counts
        )
    ]
    return np.hstack(results)[:, np.concatenate(link_counts) > 0]


def _assign_components(families: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `component_id` and `n_links` of each `signature` that belongs to a family."""
    members = families.select("family", F.posexplode("members")).select(
        (F.col("family") + F.col("pos")).alias("member"), "col.*"
    )
    spanning_edges = (
        links.filter("member != piece").select("member", "piece").toDF("a", "b")
    )
    link_counts = links.groupBy("member").agg(F.sum("links").alias("links"))
    member_components = (
        members.join(connected_components(spanning_edges), "member", "left")
        .join(link_counts, "member", "left")
        .withColumn("component", F.coalesce("component", "member"))
    )
    component_ids = member_components.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    with_component_ids = skewed_join(member_components, component_ids, ["component"])
    return with_component_ids.select(
        "signature", "component_id", n_links.alias("n_links")
    )
