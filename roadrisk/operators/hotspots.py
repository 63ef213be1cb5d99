"""Detection and scoring of hotspots: grid cells with many severe defects."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.functions.columns import explode_values, first_match
from roadrisk.functions.grid import cell_lower_bound, cell_index_columns
from roadrisk.operators.cleaning import (
    filter_dated_reports,
    defects,
    filter_valid_reports,
    with_failed_rule,
)
from roadrisk.schemas import CELL_KEY, REPORT_COLUMNS
from roadrisk.settings import DEFAULT_RULES, MAX_SEVERITY, SCORE_DECIMALS, RiskRules
from roadrisk.sources.scratch import materialize, materialize_with_metric

SWEEP_CELL_SIZES = (0.0005, 0.001, 0.002, 0.005)
SWEEP_MIN_COUNTS = (2, 3, 5, 10)
SWEEP_MIN_SEVERITIES = (2, 3, 4)


def compute_grid_density(
    reports: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the count and mean severity of valid reports per cell, without deduplication."""
    reports_with_cells = filter_valid_reports(reports).withColumns(
        cell_index_columns(rules.cell_size)
    )
    return reports_with_cells.groupBy(CELL_KEY).agg(*_density_aggregates())


def compute_cell_totals(
    clean_reports: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Aggregate clean reports into per-cell totals, which are additive across disjoint inputs."""
    return (
        clean_reports.withColumns(cell_index_columns(rules.cell_size))
        .groupBy(*CELL_KEY, *group_cols)
        .agg(
            F.count("*").alias("reports"),
            F.sum("severity").alias("severities"),
            F.sum(F.col("is_pothole").cast("int")).alias("potholes"),
        )
    )


def compute_stats_from_totals(
    totals: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Roll up `compute_cell_totals` into each cell's corner, count, mean severity and pothole count."""
    return totals.groupBy(*CELL_KEY, *group_cols).agg(
        cell_lower_bound("lat_idx", rules.cell_size).alias("lat_cell"),
        cell_lower_bound("lon_idx", rules.cell_size).alias("lon_cell"),
        F.sum("reports").alias("report_count"),
        (F.sum("severities") / F.sum("reports")).alias("avg_severity"),
        F.sum("potholes").alias("pothole_count"),
    )


def compute_cell_stats(
    clean_reports: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return one row of statistics per occupied cell and combination of `group_cols`."""
    return compute_stats_from_totals(
        compute_cell_totals(clean_reports, rules, group_cols), rules, group_cols
    )


def is_hotspot(rules: RiskRules = DEFAULT_RULES) -> Column:
    """Return whether a `compute_cell_stats` row meets the count and severity thresholds."""
    meets_min_count = F.col("report_count") >= rules.min_count
    return meets_min_count & (F.col("avg_severity") >= rules.min_severity)


def score_hotspots(cells: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Filter cells to hotspots and add a `cell_danger_score`.

    Counts are normalized by the maximum count among the hotspots. That maximum is observed while
    the hotspots are materialized, so the reports are scanned only once.
    """
    hotspots, max_count = materialize_with_metric(
        cells.filter(is_hotspot(rules)), F.max("report_count")
    )
    return _with_scores(hotspots, F.lit(max_count or 1), rules)


def detect_hotspots(reports: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Clean and aggregate raw reports, and return the scored hotspots."""
    return score_hotspots(compute_cell_stats(defects(reports, rules), rules), rules)


def compute_hotspot_coverage(
    cells: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row with the hotspot percentage of occupied cells and the max and mean scores."""
    # A score depends only on count and severity, so pre-aggregate cells by those two columns.
    cell_histogram, max_count = materialize_with_metric(
        cells.groupBy("report_count", "avg_severity").agg(F.count("*").alias("cells")),
        F.max(F.when(is_hotspot(rules), F.col("report_count"))),
    )
    score = F.when(is_hotspot(rules), F.col("cell_danger_score"))
    occupied_count = F.coalesce(F.sum("cells"), F.lit(0))
    hotspot_count = F.coalesce(
        F.sum(F.when(is_hotspot(rules), F.col("cells"))), F.lit(0)
    )
    return _with_scores(cell_histogram, F.lit(max_count or 1), rules).agg(
        occupied_count.alias("occupied_cells"),
        hotspot_count.alias("hotspot_cells"),
        F.try_divide(hotspot_count * 100.0, occupied_count).alias("coverage_pct"),
        F.max(score).alias("max_danger"),
        F.try_divide(F.sum(score * F.col("cells")), hotspot_count).alias("mean_danger"),
    )


def count_rows_by_stage(
    reports: DataFrame, edges: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `row_count` of each numbered `stage`, from raw reports to the edges to score."""
    failed_rule = F.col("failed_rule")
    count_dfs = [
        with_failed_rule(reports).agg(
            F.count("*").alias("raw"),
            F.count_if(~failed_rule.eqNullSafe("incomplete")).alias("complete"),
            F.count_if(failed_rule.isNull()).alias("valid"),
        ),
        compute_cell_stats(defects(reports, rules), rules).agg(
            F.coalesce(F.sum("report_count"), F.lit(0)).alias("deduplicated"),
            F.count_if(is_hotspot(rules)).alias("hotspots"),
        ),
        edges.agg(F.count("*").alias("scored_edges")),
    ]
    stages = F.lit([stage for df in count_dfs for stage in df.columns])
    unpivoted_dfs = [df.unpivot([], None, "stage", "row_count") for df in count_dfs]
    stage_number = F.array_position(stages, F.col("stage")).cast("int")
    return reduce(DataFrame.union, unpivoted_dfs).select(
        stage_number.alias("stage_no"), "stage", "row_count"
    )


def detect_combined_hotspots(
    feeds: Mapping[str, DataFrame], rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Detect hotspots across several report feeds and count the feeds reporting in each one."""
    tagged_feeds = [
        reports.select(*REPORT_COLUMNS, F.lit(name).alias("feed"))
        for name, reports in feeds.items()
    ]
    # Deduplicate per feed and cell so that one scan serves both outputs: the result retains each
    # report that global deduplication would keep, and every feed that has a report in a cell.
    valid_reports = filter_valid_reports(reduce(DataFrame.unionByName, tagged_feeds))
    group_cols = ("feed", *CELL_KEY)
    deduplicated = materialize(
        defects(
            valid_reports.withColumns(cell_index_columns(rules.cell_size)),
            rules,
            group_cols,
        )
    )
    feed_counts = deduplicated.groupBy(CELL_KEY).agg(
        F.size(F.collect_set("feed")).alias("feed_count")
    )
    return (
        detect_hotspots(deduplicated, rules)
        .select(*CELL_KEY, "report_count", "avg_severity", "cell_danger_score")
        .join(feed_counts, CELL_KEY)
    )


def compute_yearly_cell_stats(
    reports: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Compute cell statistics per `report_year`, deduplicating within each year."""
    group_cols = ("report_year",)
    return compute_cell_stats(
        defects(filter_dated_reports(reports), rules, group_cols), rules, group_cols
    )


def classify_yearly_changes(
    reports: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Classify hotspots as 'new', 'persisting' or 'cleared' relative to the previous year."""
    cells, latest_year = materialize_with_metric(
        compute_yearly_cell_stats(reports, rules), F.max("report_year")
    )
    hotspots = cells.filter(is_hotspot(rules))
    # Years have four digits, so this table is small enough to broadcast.
    yearly_max_counts = hotspots.groupBy("report_year").agg(
        F.max("report_count").alias("largest")
    )
    scored = _with_scores(
        hotspots.join(F.broadcast(yearly_max_counts), "report_year"),
        F.col("largest"),
        rules,
    )
    current = scored.select(*CELL_KEY, "report_year", "cell_danger_score")
    previous = current.filter(F.col("report_year") < F.lit(latest_year)).select(
        *CELL_KEY,
        (F.col("report_year") + 1).alias("report_year"),
        F.col("cell_danger_score").alias("previous_score"),
    )
    trend = first_match(
        [
            (F.isnull("previous_score"), "new"),
            (F.isnull("cell_danger_score"), "cleared"),
        ],
        "persisting",
    )
    return current.join(previous, [*CELL_KEY, "report_year"], "full").withColumn(
        "trend", trend
    )


def run_parameter_sweep(
    clean_reports: DataFrame,
    cell_sizes: Sequence[float] = SWEEP_CELL_SIZES,
    min_counts: Sequence[int] = SWEEP_MIN_COUNTS,
    min_severities: Sequence[float] = SWEEP_MIN_SEVERITIES,
) -> DataFrame:
    """Count occupied cells, hotspots and hotspot reports for each parameter combination.

    The reports are read once. Cells with the same count and severity are aggregated before the
    thresholds are applied, so additional thresholds add very little cost.
    """
    cell_size = F.col("cell_size")
    cell_histogram = (
        clean_reports.withColumn("cell_size", explode_values(cell_sizes))
        .groupBy(
            cell_size,
            F.floor(F.col("lat") / cell_size),
            F.floor(F.col("lon") / cell_size),
        )
        .agg(*_density_aggregates())
        .groupBy(cell_size, "report_count", "avg_severity")
        .agg(F.count("*").alias("cells"))
    )
    param_grid = (
        clean_reports.sparkSession.range(1, numPartitions=1)
        .select(explode_values(cell_sizes).alias("cell_size"))
        .withColumn("min_count", explode_values(min_counts))
        .withColumn("min_severity", explode_values(min_severities))
    )
    hotspot_count = F.when(
        (F.col("report_count") >= F.col("min_count"))
        & (F.col("avg_severity") >= F.col("min_severity")),
        F.col("cells"),
    )
    return (
        param_grid.join(cell_histogram, "cell_size", "left")
        .groupBy(param_grid.columns)
        .agg(
            F.sum("cells").alias("occupied_cells"),
            F.sum(hotspot_count).alias("hotspot_cells"),
            F.sum(hotspot_count * F.col("report_count")).alias("hotspot_reports"),
        )
        .fillna(0)
    )


def _density_aggregates() -> list[Column]:
    return [F.count("*").alias("report_count"), F.avg("severity").alias("avg_severity")]


def _with_scores(cells: DataFrame, max_count: Column, rules: RiskRules) -> DataFrame:
    norm_count = F.col("report_count") / max_count
    norm_severity = F.col("avg_severity") / float(MAX_SEVERITY)
    score = norm_count * rules.count_weight + norm_severity * rules.severity_weight
    return cells.withColumns(
        {
            "norm_count": norm_count,
            "norm_severity": norm_severity,
            "cell_danger_score": F.round(score, SCORE_DECIMALS),
        }
    )
