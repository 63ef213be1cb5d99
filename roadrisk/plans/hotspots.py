"""Hotspot detection and reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import (
    cleaning,
    clusters,
    hotspot_views,
    hotspots,
    ingest,
    places,
)
from roadrisk.operators.significance import local_concentration
from roadrisk.plans.dataset import Dataset
from roadrisk.sources import csv_files
from roadrisk.sources.inputs import Inputs


def detect_hotspots(
    spark: SparkSession, inputs: Inputs | str, out_dir: str | None = None
) -> DataFrame:
    """Clean the reports, score the cells with many severe defects, and write both tables."""
    data = Dataset(spark, inputs, out_dir)
    clean_reports = data.save(
        "clean_reports", cleaning.clean_reports(data["raw_reports"], data.rules)
    )
    cells = hotspots.compute_cell_stats(clean_reports, data.rules)
    return data.save("hotspots", hotspots.score_hotspots(cells, data.rules))


def grid_density(
    spark: SparkSession, inputs: Inputs | str, out_dir: str | None = None
) -> DataFrame:
    """Count valid reports per cell in the given CSV files, or in a CSV export of raw reports."""
    data = Dataset(spark, inputs, out_dir)
    reports = data["raw_reports"]
    if not data.inputs.reports_csv:
        csv_files.write_reports_csv(reports, data.output("reports_csv"))
        reports = csv_files.read_reports_csv(spark, data.output("reports_csv"))
    return hotspots.compute_grid_density(reports, data.rules)


def cell_stats(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute counts and averages of the clean reports in each occupied cell."""
    data = Dataset(spark, inputs)
    return hotspots.compute_cell_stats(data.defects, data.rules)


def hotspot_coverage(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute the share of occupied cells that are hotspots, and their maximum and mean danger."""
    return hotspots.compute_hotspot_coverage(
        cell_stats(spark, inputs), Inputs.of(inputs).rules
    )


def hotspot_significance(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Test cells for statistically significant clustering of reports, to validate thresholds."""
    return local_concentration(cell_stats(spark, inputs), Inputs.of(inputs).rules)


def combined_feed_hotspots(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Detect hotspots in all four report feeds, deduplicating across them."""
    data = Dataset(spark, inputs)
    source = data.inputs.source
    return hotspots.detect_combined_hotspots(
        {
            "portal": ingest.normalize_requests(data["service_requests"], source),
            "pages": ingest.page_reports(
                ingest.decode_pages(data["request_pages"]), source
            ),
            "exports": csv_files.parse_report_lines(data["report_lines"]),
            "raw": data["raw_reports"],
        },
        data.rules,
    )


def yearly_hotspot_changes(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Classify hotspots as new, persisting or cleared in each year."""
    data = Dataset(spark, inputs)
    return hotspots.classify_yearly_changes(data["raw_reports"], data.rules)


def hotspot_parameter_sweep(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Count the hotspots under 48 combinations of cell size and thresholds."""
    return hotspots.run_parameter_sweep(Dataset(spark, inputs).defects)


def danger_histogram(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Compute a 35-bin histogram of hotspot danger scores."""
    return hotspot_views.danger_histogram(Dataset(spark, inputs).hotspots)


def top_hotspot_markers(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Build map markers for the 300 most dangerous cells."""
    data = Dataset(spark, inputs)
    return hotspot_views.hotspot_markers(data.hotspots, rules=data.rules)


def hotspot_tile_pyramid(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Roll the hotspots up into map tiles for eleven zoom levels."""
    return hotspot_views.tile_pyramid(Dataset(spark, inputs).hotspots)


def hotspot_zones(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Merge adjacent hotspots into damage zones and summarise each zone."""
    return hotspot_views.hotspot_zones(Dataset(spark, inputs).hotspots)


def density_clusters(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Cluster the clean reports by density, allowing arbitrary shapes instead of grid cells."""
    return clusters.density_clusters(Dataset(spark, inputs).defects)


def place_hotspot_ranking(spark: SparkSession, inputs: Inputs | str) -> DataFrame:
    """Rank the ten most dangerous hotspots in each town and district."""
    data = Dataset(spark, inputs)
    return places.place_hotspot_ranking(data.hotspots, data["place_boundaries"])
