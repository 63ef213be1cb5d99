"""Distributed least-cost searches over a graph partitioned into regions.

In each pass, tasks propagate search labels within individual regions. Labels that cross a region
boundary are merged by a shuffle, and those that improve on the best known label start the next
pass in the region that owns their node. The number of passes depends on how many regions a route
crosses, not on its edge count, and only labels at region boundaries are shuffled.

A search for an unreachable target would explore every reachable node. To avoid this, when a search
visits a target's region without reaching the target, a reverse search starts from that target, and
whichever of the two finishes first determines the result. Targets whose region is never visited
are ruled out using the graph's weakly connected components.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.operators.dealing import repartition_if_needed, estimate_num_tasks
from roadrisk.operators.graph.kernels.searching import RESULT_SCHEMA, SearchOptions
from roadrisk.operators.graph.regions import Regions
from roadrisk.operators.joins import skewed_join
from roadrisk.sources.scratch import materialize, materialize_to_parquet, store_with

SEARCH_KEY = ["objective", "search"]
_SLOT_KEY = [*SEARCH_KEY, "node_id"]
_LABEL_COLUMNS = ["cost", "tie"]
_LIMIT_COLUMNS = ["bound", "ceiling"]
_LANDMARK_CONDITION = "wanted OR toll > 0"

# A reverse search's objective is named <starting pass><marker><original objective>.
_PROBE_MARKER = "~"
# Check components after this many passes, or sooner if the number of searches with unreached
# targets exceeds the threshold.
_GRACE_PASSES = 3
_REVERSE_SEARCH_THRESHOLD = 64


@dataclass(frozen=True)
class Objective:
    """The cost function a search minimises, defined as SQL expressions over edge attributes.

    Attributes:
        cost: the edge's contribution to the path cost. Must be non-negative.
        tie: an integer summed along the path and used to break ties between equal costs.
        allowed: a predicate selecting the edges that may be used.
        level: excludes the edge from searches whose `ceiling` is below this value.
        backward: whether to traverse edges in reverse.
    """

    name: str
    cost: str
    tie: str = "0"
    allowed: str = "true"
    level: str = "0"
    backward: bool = False


def run_searches(
    regions: Regions,
    objectives: Sequence[Objective],
    seeds: DataFrame,
    *,
    targets: DataFrame | None = None,
    tolls: DataFrame | None = None,
    watch: str = "false",
    method: SearchOptions = SearchOptions(),
    components: Callable[[], DataFrame] | None = None,
    race: bool = False,
) -> DataFrame:
    """Run searches to completion and return `cost` and `tie` per search and `node_id`.

    A search is identified by its `objective` and a numeric `search` ID; all tables have these two
    columns and a `node_id`. The result contains the final label of every seed, every reached target
    and every watched node within the bound. Callers should ignore rows for other nodes. If
    `method.trace` is set, it contains only targets, each with its path back to the seed in `trail`.

    Args:
        seeds: start nodes, optionally with an initial `tie`, a cost `bound` and a `ceiling`. Must
            also include the search's `target_count` when targets are given.
        targets: nodes to reach. A search does not expand beyond its farthest target.
        tolls: an additional per-search cost, `toll`, for entering a node.
        watch: a SQL predicate on arcs. The destination nodes of matching arcs are watched.
        components: returns each node's weakly connected component; called only if targets remain
            unreached. Passing it also enables reverse searches, and requires each search to have a
            single seed whose node ID is the `search` ID.
        race: treat searches that share a `search` ID, one per objective, as alternative ways to
            compute the same result. All stop once one finishes, and only its labels are final.
    """
    weight_fn = partial(_compute_arc_weights, objectives=objectives, watch=watch)
    is_unreached = F.col("wanted") & (F.coalesce("cost", F.lit(math.inf)) == math.inf)
    # A bottleneck cost is provisional until its search finishes, even at a reached target.
    is_unresolved = F.col("wanted") if method.bottleneck else is_unreached
    labels_per_task = regions.tiling.labels_per_task
    seeds = _seeds_to_labels(seeds)
    pass_input = state = _build_landmarks(seeds, targets, tolls)
    pass_results, has_reverse_searches, components_checked, state_size = (
        [],
        False,
        False,
        0,
    )
    while True:
        pass_input = pass_input.withColumn("landmark", F.expr(_LANDMARK_CONDITION))
        split_condition = "wanted AND NOT starts AND toll = 0"
        pass_result, exit_count = regions.visit(
            pass_input, weight_fn, method.run, RESULT_SCHEMA, split_condition
        )
        pass_results.append(pass_result)
        if not exit_count:
            break
        method = replace(method, tally=False)
        if race:
            pass_result = _filter_undecided_races(pass_result, len(objectives))
        needs_reverse_search = F.col("sighted") & is_unresolved & ~_is_reverse_search()
        incomplete_count = F.approx_count_distinct(
            F.when(is_unreached, F.xxhash64(*SEARCH_KEY))
        )
        tasks = math.ceil((state_size + exit_count) / labels_per_task)
        state, (candidate_count, incomplete_count, state_size) = store_with(
            _merge_search_state(
                state,
                pass_result,
                is_unresolved if has_reverse_searches else None,
                tasks,
            ),
            F.array(F.count_if(needs_reverse_search), incomplete_count, F.count("*")),
        )
        exceeds_threshold = incomplete_count > (
            0 if len(pass_results) >= _GRACE_PASSES else _REVERSE_SEARCH_THRESHOLD
        )
        if components and exceeds_threshold and not components_checked:
            state = materialize_to_parquet(
                _drop_unreachable_targets(state, is_unreached, components())
            )
            components_checked = True
        if components and candidate_count:
            state = _union_by_name(
                [
                    state,
                    _build_reverse_searches(
                        state.filter(needs_reverse_search), len(pass_results)
                    ),
                ]
            )
            has_reverse_searches = True
        pass_input = _prepare_next_pass(state, targets is not None, method.stretch)

    if method.trace:
        seed_targets = seeds.join(targets, _SLOT_KEY, "left_semi")
        paths = _reconstruct_paths(
            seed_targets, pass_results, regions.tiling.rows_per_task
        )
        return paths.withColumn("trail", F.col("trail.node_id"))
    if watch == "false":
        pass_results = [
            pass_result.filter("wanted OR exits IS NOT TRUE")
            for pass_result in pass_results
        ]
    labels = _union_by_name([seeds, *pass_results]).filter(F.col("cost") < math.inf)
    if has_reverse_searches:
        reverse_labels = labels.filter(
            _is_reverse_search() & F.col("wanted") & F.lit(method.bottleneck)
        )
        labels = labels.filter(~_is_reverse_search()).union(
            _mirror_targets(reverse_labels, _base_objective())
        )
    if watch != "false" and len(pass_results) > 1:
        labels = _repartition_by_slot(
            labels, math.ceil(labels.count() / labels_per_task)
        )
    best_label = F.min(F.struct(*_LABEL_COLUMNS)).alias("best")
    return labels.groupBy(_SLOT_KEY).agg(best_label).select(*_SLOT_KEY, "best.*")


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _repartition_by_slot(labels: DataFrame, tasks: int) -> DataFrame:
    """Repartition labels by search and node.

    Labels compress so well that a partition sized by bytes would have millions of rows to sort.
    """
    return repartition_if_needed(labels, tasks, *_SLOT_KEY)


def _seeds_to_labels(seeds: DataFrame) -> DataFrame:
    defaults = {"tie": 0, "bound": math.inf, "ceiling": math.inf, "target_count": 0}
    missing_cols = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in seeds.columns
    }
    return seeds.withColumns(missing_cols).selectExpr(
        *_SLOT_KEY, "0D AS cost", "bigint(tie) AS tie", *_LIMIT_COLUMNS, "target_count"
    )


def _build_landmarks(
    seeds: DataFrame, targets: DataFrame | None, tolls: DataFrame | None
) -> DataFrame:
    """Union the seeds (`starts`), targets (`wanted`) and toll nodes (`toll`) into one table."""
    dfs = [seeds.selectExpr("*", "true AS starts", "false AS wanted", "0D AS toll")]
    if targets is not None:
        dfs.append(
            targets.selectExpr(
                *_SLOT_KEY, "false AS starts", "true AS wanted", "0D AS toll"
            )
        )
    if tolls is not None:
        dfs.append(
            tolls.selectExpr(*_SLOT_KEY, "false AS starts", "false AS wanted", "toll")
        )
    return _union_by_name(dfs)


def _compute_arc_weights(
    arcs: DataFrame, objectives: Sequence[Objective], watch: str
) -> DataFrame:
    def build_case_expr(field: str) -> str:
        cases = " ".join(
            f"WHEN '{objective.name}' THEN {getattr(objective, field)}"
            for objective in objectives
        )
        return f"(CASE plain_objective {cases} END)"

    cost = f"double{build_case_expr('cost')}"
    arcs = arcs.withColumn("plain_objective", _base_objective())
    is_backward = F.expr(build_case_expr("backward")) != _is_reverse_search()
    allowed_arcs = arcs.filter(
        (F.col("backward") == is_backward) & F.expr(build_case_expr("allowed"))
    )
    return allowed_arcs.selectExpr(
        *Regions.ARC_COLUMNS,
        f"{watch} AS watched",
        f"if({cost} >= 0 AND {cost} < double('inf'), {cost},"
        " raise_error('an edge cost is negative or not finite')) AS cost",
        f"bigint{build_case_expr('tie')} AS tie",
        f"double{build_case_expr('level')} AS level",
    )


def _filter_undecided_races(pass_result: DataFrame, num_objectives: int) -> DataFrame:
    """Keep the rows of `search` IDs that are still running under every objective."""
    running_counts = (
        pass_result.filter("exits")
        .select(SEARCH_KEY)
        .distinct()
        .groupBy("search")
        .count()
    )
    return skewed_join(
        pass_result,
        running_counts.filter(F.col("count") == num_objectives),
        ["search"],
        "left_semi",
    )


def _merge_search_state(
    state: DataFrame, pass_result: DataFrame, is_unresolved: Column | None, tasks: int
) -> DataFrame:
    """Merge a pass result into the landmarks and boundary labels of the running searches.

    An improved boundary label is flagged `starts`. A target is flagged `sighted` in the first pass
    that visits its region. If `is_unresolved` is given, targets are reconciled with those of their
    reverse searches.
    """
    running_searches = (
        pass_result.filter("exits")
        .select(*SEARCH_KEY, F.col("exits").alias("running"))
        .distinct()
    )
    new_labels = (
        pass_result.filter("exits OR wanted")
        .drop("wanted")
        .withColumnRenamed("exits", "starts")
    )
    label = F.when(
        F.isnotnull("cost"), F.struct(*_LABEL_COLUMNS, "starts", *_LIMIT_COLUMNS)
    )
    combined = _union_by_name([state.withColumn("starts", F.lit(False)), new_labels])
    combined = skewed_join(
        combined,
        running_searches,
        SEARCH_KEY,
        "inner" if is_unresolved is None else "left",
    )
    merged = (
        _repartition_by_slot(combined, tasks)
        .groupBy(_SLOT_KEY)
        .agg(
            F.min(label).alias("best"),
            (F.count_if("wanted") > 0).alias("wanted"),
            F.coalesce(F.sum("toll"), F.lit(0.0)).alias("toll"),
            (F.count_if(F.expr("wanted AND cost IS NULL")) * F.count("cost") > 0).alias(
                "sighted"
            ),
            (F.count("running") > 0).alias("running"),
        )
        .select(*_SLOT_KEY, "best.*", "wanted", "toll", "sighted", "running")
        .fillna(False, ["starts"])
    )
    return (
        merged
        if is_unresolved is None
        else _drop_resolved_searches(merged, is_unresolved)
    ).drop("running")


def _is_reverse_search() -> Column:
    return F.col("objective").contains(_PROBE_MARKER)


def _base_objective() -> Column:
    return F.substring_index("objective", _PROBE_MARKER, -1)


def _mirror_targets(targets: DataFrame, objective: Column) -> DataFrame:
    """Swap `search` and `node_id` to convert targets between a search and its reverse search."""
    swapped_cols = {
        "objective": objective,
        "search": F.col("node_id"),
        "node_id": F.col("search"),
    }
    return targets.withColumns(swapped_cols)


def _build_reverse_searches(
    unresolved_targets: DataFrame, pass_number: int
) -> DataFrame:
    reverse_objective = F.concat(F.lit(f"{pass_number}{_PROBE_MARKER}"), "objective")
    targets = _mirror_targets(unresolved_targets.select(_SLOT_KEY), reverse_objective)
    seeds = _seeds_to_labels(targets.withColumn("node_id", F.col("search")).distinct())
    return _build_landmarks(seeds, targets, None).drop("target_count")


def _drop_unreachable_targets(
    state: DataFrame, is_unreached: Column, components: DataFrame
) -> DataFrame:
    """Drop unreached targets that are not in the same connected component as their seed."""
    candidates = state.filter(is_unreached)
    for node_col in ("search", "node_id"):
        candidates = skewed_join(
            candidates, components.toDF(node_col, f"{node_col}_component"), [node_col]
        )
    candidates = candidates.filter("search_component = node_id_component")
    return state.filter(~is_unreached).union(candidates.select(state.columns))


def _drop_resolved_searches(state: DataFrame, is_unresolved: Column) -> DataFrame:
    """Cancel a reverse search once its target is resolved, and both directions once either ends."""
    endpoints = F.array("search", "node_id")
    forward_endpoints = F.when(_is_reverse_search(), F.reverse(endpoints)).otherwise(
        endpoints
    )
    pair_window = Window.partitionBy(_base_objective(), forward_endpoints)
    both_running = F.bool_and("running").over(pair_window) & F.bool_or(
        ~_is_reverse_search()
    ).over(pair_window)
    is_wanted = F.when(
        F.bool_and(is_unresolved).over(pair_window), both_running
    ).otherwise(~_is_reverse_search())
    targets = state.filter("wanted").withColumn("wanted", is_wanted)
    return targets.union(state.filter("NOT wanted")).filter("running")


def _reconstruct_paths(
    seed_targets: DataFrame, pass_results: list[DataFrame], nodes_per_task: int
) -> DataFrame:
    """Reconstruct each target's path from the segments (`leg`) returned by the passes.

    `tie` counts edges, so the label of every node on a path is known. A path can be extended along
    any segment that starts with exactly that label, and the lexicographically smallest list of
    node IDs is selected.
    """
    # Pad the unknown part of a path with the maximum node ID so that a path sorts before its prefix.
    padding_expr = f"array_repeat(({2**63 - 1} AS node_id, 0D AS cost), int(tie) + 1 - size(trail))"
    best_path = F.min(
        F.struct(
            *_LABEL_COLUMNS,
            F.concat("trail", F.expr(padding_expr)).alias("padded"),
            "trail",
        )
    )
    output_cols = [*_SLOT_KEY, "best.cost", "best.tie", "best.trail"]
    segments = _union_by_name(pass_results).filter(
        ~_is_reverse_search() & (F.col("cost") < math.inf)
    )
    zero_length_paths = seed_targets.withColumn(
        "leg", F.array(F.struct("node_id", "cost"))
    )
    reached_targets = _union_by_name(
        [segments.filter("wanted"), zero_length_paths]
    ).withColumnRenamed("leg", "trail")
    tasks = estimate_num_tasks(segments.filter("wanted"), F.size("leg"), nodes_per_task)
    # Repartition first: partial aggregation would sort whole files of paths and shuffle each path
    # with a padded copy.
    reached_targets = repartition_if_needed(reached_targets, tasks, *_SLOT_KEY)
    paths = (
        reached_targets.groupBy(_SLOT_KEY)
        .agg(best_path.alias("best"))
        .select(output_cols)
    )
    completed_paths = []
    if len(pass_results) == 1:
        return paths

    cross_region_searches = (
        pass_results[0]
        .filter("exits")
        .select(*SEARCH_KEY, F.col("exits").alias("changed"))
        .distinct()
    )
    paths = skewed_join(paths, cross_region_searches, SEARCH_KEY, "left").fillna(
        False, ["changed"]
    )
    join_key = [*SEARCH_KEY, "via", "via_cost", "via_tie"]
    tasks = estimate_num_tasks(segments, F.size("leg"), nodes_per_task)
    # Most searches end in their first region; drop their segments to avoid sorting them repeatedly.
    segments = skewed_join(
        segments, cross_region_searches, SEARCH_KEY, "left_semi"
    ).select(*_SLOT_KEY, *_LABEL_COLUMNS, "leg")
    # Segments share most of their nodes and compress well, so a Parquet split would hold too many.
    segments = materialize(
        repartition_if_needed(segments, tasks, *_SLOT_KEY).toDF(*join_key, "leg")
    ).hint("merge")
    while True:
        paths, changed_count = store_with(paths, F.count_if("changed"))
        completed_paths.append(paths.filter("NOT changed").drop("changed"))
        if not changed_count:
            return _union_by_name(completed_paths)
        paths = paths.filter("changed").withColumnRenamed("trail", "before")
        steps = paths.select(
            *_SLOT_KEY, "tie", F.posexplode("before").alias("step", "at")
        ).selectExpr(
            *_SLOT_KEY,
            "step",
            "at.node_id AS via",
            "at.cost AS via_cost",
            "tie - step AS via_tie",
        )
        extended_path = F.concat(F.slice("before", 1, "step"), "leg")
        paths = (
            paths.join(skewed_join(steps, segments, join_key), _SLOT_KEY, "left")
            .withColumn(
                "trail", F.explode(F.array_compact(F.array("before", extended_path)))
            )
            .groupBy(_SLOT_KEY)
            .agg(
                best_path.alias("best"),
                (best_path["trail"] != F.first("before")).alias("changed"),
            )
            .select(*output_cols, "changed")
        )


def _prepare_next_pass(
    state: DataFrame, has_targets: bool, stretch: float
) -> DataFrame:
    """Build the input of the next pass, pruning labels that can no longer improve any target."""
    pass_input = state.filter(f"starts OR {_LANDMARK_CONDITION}")
    if not has_targets:
        return pass_input.withColumn("target_count", F.lit(0))
    target_stats = (
        state.filter("wanted")
        .groupBy(SEARCH_KEY)
        .agg(
            F.count("*").alias("target_count"),
            F.max(F.coalesce("cost", F.lit(math.inf))).alias("farthest"),
        )
    )
    bound = F.least("bound", F.col("farthest") / stretch)
    should_expand = F.col("starts") & (F.col("cost") <= bound)
    return skewed_join(pass_input, target_stats, SEARCH_KEY).withColumns(
        {"bound": bound, "starts": should_expand}
    )
