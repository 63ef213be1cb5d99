"""Validate and deduplicate damage reports."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from roadrisk.functions.columns import first_match
from roadrisk.functions.grid import cell_key, site_index_columns
from roadrisk.functions.numbers import is_number
from roadrisk.functions.sphere import is_valid_latitude, is_valid_longitude
from roadrisk.functions.times import parse_report_time, report_year
from roadrisk.operators.ordering import row_index_in_partition
from roadrisk.schemas import SITE_KEY
from roadrisk.settings import (
    DEFAULT_RULES,
    MAX_SEVERITY,
    MIN_SEVERITY,
    POTHOLE_DAMAGE_TYPE,
    RiskRules,
)

# Severity ties within a site are broken by these columns, ascending with nulls last.
_TIE_BREAKERS = ["report_id", "lat", "lon", "damage_type", "source", "timestamp"]


def validation_rules() -> dict[str, Column]:
    """Return the conditions a valid report must meet, keyed by failure reason, in check order."""
    has_id = F.isnotnull("report_id") & (F.col("report_id") != "")
    return {
        "incomplete": has_id
        & is_number("lat")
        & is_number("lon")
        & F.isnotnull("severity"),
        "latitude": is_valid_latitude("lat"),
        "longitude": is_valid_longitude("lon"),
        "severity": F.col("severity").between(MIN_SEVERITY, MAX_SEVERITY),
    }


def with_failed_rule(reports: DataFrame) -> DataFrame:
    """Add `failed_rule`: the first rule a report fails, or null if it is valid."""
    failed_rule = first_match(
        (~condition, name) for name, condition in validation_rules().items()
    )
    return reports.withColumn("failed_rule", failed_rule)


def filter_complete_reports(reports: DataFrame) -> DataFrame:
    """Return reports that have an id, coordinates and a severity, without range checks."""
    return reports.filter(validation_rules()["incomplete"])


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Return reports that pass every rule. Range checks are pushed down to the scan."""
    return reports.filter(reduce(operator.and_, validation_rules().values()))


def filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Return valid reports with a parseable timestamp, adding `report_year`."""
    with_year = filter_valid_reports(reports).withColumn("report_year", report_year())
    return with_year.filter(F.isnotnull("report_year"))


def filter_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return reports that fail validation, with their original values and `failed_rule`."""
    return with_failed_rule(reports).filter(F.isnotnull("failed_rule"))


def dedupe_reports(
    reports: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Deduplicate valid reports, keeping the most severe per site and `group_cols` group.

    Each task reduces its rows to one per site before the shuffle, so a hot key, such as a
    geocoder's fallback location, does not cause skew. This can be run incrementally: applying it
    to previous results plus new reports is equivalent to deduplicating all reports.
    """
    tie_breakers = [
        F.asc_nulls_last(name) for name in _TIE_BREAKERS if name in reports.columns
    ]
    site_key = cell_key(*site_index_columns(rules.site_size).values())
    severity_window = Window.partitionBy(site_key, *group_cols).orderBy(
        F.desc("severity"), *tie_breakers
    )
    return (
        reports.withColumn("place", F.row_number().over(severity_window))
        .filter(F.col("place") == 1)
        .select(reports.columns)
    )


def finalize_reports(reports: DataFrame) -> DataFrame:
    """Parse the timestamp and add `is_pothole`, which is null when `damage_type` is null."""
    return reports.withColumns(
        {"timestamp": parse_report_time(), "is_pothole": _is_pothole()}
    )


def clean_reports(reports: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Validate, deduplicate and parse raw reports."""
    return finalize_reports(dedupe_reports(filter_valid_reports(reports), rules))


def defects(
    reports: DataFrame,
    rules: RiskRules = DEFAULT_RULES,
    group_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Return clean reports without `source` and `timestamp`, to avoid reading or sorting them."""
    projected = filter_valid_reports(reports).select(
        *group_cols, "report_id", "lat", "lon", "severity", "damage_type"
    )
    return dedupe_reports(projected, rules, group_cols).withColumn(
        "is_pothole", _is_pothole()
    )


def cleaning_audit(reports: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Return one row counting input reports, rejections per rule, duplicates and kept rows."""
    failed_rule = F.col("failed_rule")
    is_valid = failed_rule.isNull()
    site_cols = [
        F.when(is_valid, index).alias(name)
        for name, index in site_index_columns(rules.site_size).items()
    ]

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    group_counts = with_failed_rule(reports).groupBy(failed_rule, *site_cols).count()
    return group_counts.agg(
        count_rows_where(F.lit(True)).alias("input_rows"),
        *[
            count_rows_where(failed_rule == name).alias(f"removed_{name}")
            for name in validation_rules()
        ],
        (count_rows_where(is_valid) - F.count_if(is_valid)).alias("removed_duplicates"),
        F.count_if(is_valid).alias("kept_rows"),
    )


def clean_with_audit(
    reports: DataFrame,
    save: Callable[[DataFrame], DataFrame],
    rules: RiskRules = DEFAULT_RULES,
) -> tuple[DataFrame, DataFrame]:
    """Return the clean reports persisted by `save` and the `cleaning_audit` row, in one scan.

    Observed metrics double-count tasks that are rerun after executor loss. To detect this, each
    task also records the id of its first row, and the audit is recomputed if any id repeats.
    """
    failed_rule = F.col("failed_rule")
    row_id = F.col("number")
    observation = Observation()
    counts = {"input_rows": F.count("*")}
    counts |= {
        f"removed_{name}": F.count_if(failed_rule == name)
        for name in validation_rules()
    }
    first_row_ids = F.collect_list(F.when(row_index_in_partition(row_id) == 0, row_id))
    observed = (
        with_failed_rule(reports)
        .withColumn("number", F.monotonically_increasing_id())
        .observe(
            observation,
            *[count.alias(name) for name, count in counts.items()],
            F.count_if(failed_rule.isNull()).alias("valid"),
            (F.size(first_row_ids) == F.size(F.array_distinct(first_row_ids))).alias(
                "each_once"
            ),
        )
    )
    valid_reports = observed.filter(failed_rule.isNull()).select(reports.columns)
    cleaned = save(finalize_reports(dedupe_reports(valid_reports, rules)))
    # When Spark optimizes away an empty plan, it drops the observation as well.
    if not (kept_count := cleaned.count()) or not observation.get["each_once"]:
        return cleaned, cleaning_audit(reports, rules)
    audit = {name: observation.get[name] for name in counts}
    audit |= {
        "removed_duplicates": observation.get["valid"] - kept_count,
        "kept_rows": kept_count,
    }
    audit_cols = [
        F.lit(count).cast("long").alias(name) for name, count in audit.items()
    ]
    return cleaned, reports.sparkSession.range(1, numPartitions=1).select(audit_cols)


def find_repeat_sites(
    reports: DataFrame, rules: RiskRules = DEFAULT_RULES
) -> DataFrame:
    """Return sites with at least two distinct report ids, which deduplication would hide."""
    return (
        filter_valid_reports(reports)
        .withColumns(
            {**site_index_columns(rules.site_size), "time": parse_report_time()}
        )
        .groupBy(SITE_KEY)
        .agg(
            F.count_distinct("report_id").alias("distinct_reports"),
            F.count("*").alias("row_count"),
            F.max("severity").alias("max_severity"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
        .filter(F.col("distinct_reports") >= 2)
    )


def _is_pothole() -> Column:
    return F.col("damage_type") == POTHOLE_DAMAGE_TYPE
