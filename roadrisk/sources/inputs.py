"""Input locations and settings for jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadrisk.schemas import ROAD_TABLES, TABLE_SCHEMAS
from roadrisk.settings import DEFAULT_RULES, PORTAL_SOURCE, SPEED_MPS, RiskRules
from roadrisk.sources.csv_files import read_reports_csv
from roadrisk.sources.json_files import read_service_requests
from roadrisk.sources.tables import get_input_path


@dataclass(frozen=True)
class Inputs:
    """A job's input tables and settings. Jobs also accept a directory path to use the defaults.

    Attributes:
        folder: directory containing the input tables as Parquet.
        rules: rules that define what is classified as dangerous.
        source: source label for reports derived from service requests.
        speed_mps: driving speed used to convert distances to travel times.
        reports_csv: CSV files with headers to read instead of the `raw_reports` table.
        line_breaks: whether CSV fields may span multiple lines. If not, large files are split.
        requests_json: JSON files to read instead of the `service_requests` table.
        json_arrays: whether each JSON file is one array (the portal format) instead of JSON Lines.
        network: directory to read `road_nodes` and `road_edges` from instead of `folder`.
        trips: Parquet table to read instead of the `trips` table.
    """

    folder: str
    rules: RiskRules = DEFAULT_RULES
    source: str = PORTAL_SOURCE
    speed_mps: float = SPEED_MPS
    reports_csv: str | None = None
    line_breaks: bool = False
    requests_json: str | None = None
    json_arrays: bool = False
    network: str | None = None
    trips: str | None = None

    @classmethod
    def of(cls, inputs: "Inputs | str") -> "Inputs":
        """Return an `Inputs` instance unchanged, or build one from a directory path."""
        return inputs if isinstance(inputs, cls) else cls(str(inputs))

    def path(self, table_name: str) -> str:
        """Resolve the path of an input table, applying any override."""
        if self.network and table_name in ROAD_TABLES:
            return get_input_path(self.network, table_name)
        path_overrides = {
            "raw_reports": self.reports_csv,
            "service_requests": self.requests_json,
            "trips": self.trips,
        }
        return path_overrides.get(table_name) or get_input_path(self.folder, table_name)

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if table_name == "raw_reports" and self.reports_csv:
            return read_reports_csv(spark, self.reports_csv, self.line_breaks)
        if table_name == "service_requests" and self.requests_json:
            return read_service_requests(spark, self.requests_json, self.json_arrays)
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )
