"""Access to a job's input tables and commonly used intermediate results."""

import posixpath
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators import cleaning, hotspots, scoring
from roadrisk.operators.routing.network import RoadNetwork
from roadrisk.operators.routing.trips import snap_trips
from roadrisk.operators.spatial.nearest import NodeIndex
from roadrisk.session import run_concurrently
from roadrisk.sources.folders import Folder
from roadrisk.sources.inputs import Inputs
from roadrisk.sources.scratch import new_scratch_path
from roadrisk.sources.tables import write_stage


class Dataset:
    """Per-job view of a data directory. No state is shared between jobs."""

    def __init__(
        self, spark: SparkSession, inputs: Inputs | str, out_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.inputs = Inputs.of(inputs)
        self.rules = self.inputs.rules
        self._out_dir, self._choosing = out_dir, Lock()

    def __getitem__(self, name: str) -> DataFrame:
        return self.inputs.read(self.spark, name)

    @property
    def out_dir(self) -> str:
        """The job's output directory, resolved under a lock so concurrent steps share it."""
        with self._choosing:
            self._out_dir = self._out_dir or new_scratch_path(self.spark, "output")
        return str(self._out_dir)

    def output(self, name: str) -> str:
        """Return the path of a named output, raising if it overlaps a user-supplied input."""
        path = posixpath.join(self.out_dir, name)
        for input_path in filter(
            None, (self.inputs.reports_csv, self.inputs.requests_json)
        ):
            if Folder(self.spark, path).overlaps(Folder(self.spark, input_path)):
                raise ValueError(
                    f"writing to {path} would change the input {input_path}"
                )
        return path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output table, overwriting any existing one, and return the stored table."""
        return write_stage(df, self.output(name))

    @cached_property
    def defects(self) -> DataFrame:
        """The clean reports, without source and timestamp."""
        return cleaning.defects(self["raw_reports"], self.rules)

    @cached_property
    def hotspots(self) -> DataFrame:
        """The scored hotspots detected in the raw reports."""
        return hotspots.detect_hotspots(self["raw_reports"], self.rules)

    @cached_property
    def edges(self) -> DataFrame:
        """The unscored road edges with known endpoints, including their coordinates."""
        located_edges = scoring.with_end_positions(
            self["road_edges"], self["road_nodes"]
        )
        return scoring.prepare_edges(located_edges, self.rules)

    @cached_property
    def scored_edges(self) -> DataFrame:
        """The road edges with their danger weights."""
        return scoring.with_danger(self.edges, self.hotspots, self.rules)

    @cached_property
    def network(self) -> RoadNetwork:
        """The routing network built from the scored edges."""
        return RoadNetwork(self.scored_edges)

    @cached_property
    def node_index(self) -> NodeIndex:
        """The spatial index of road nodes, used for snapping."""
        return NodeIndex(self["road_nodes"])

    @cached_property
    def snapped_trips(self) -> DataFrame:
        """The trips with origin and destination snapped to the nearest road nodes."""
        return snap_trips(self["trips"], self.node_index)

    def routing_inputs(self, scored: bool = True) -> tuple[RoadNetwork, DataFrame]:
        """Return the network, with danger weights if `scored`, and the snapped trips."""
        network, trips = run_concurrently(
            self.spark,
            lambda: self.network if scored else RoadNetwork(self.edges),
            lambda: self.snapped_trips,
        )
        return network, trips
