"""The coverage job: from one snapshot of activities, routes and athletes to
route statistics, with every intermediate table available.

Stages, each a DataFrame:

1. relevance    lossy 200 m test on simplified lines (true and false rows)
2. pieces       full tracks of relevant pairs clipped to the corridor and
                cut where they cross, touch or retrace themselves
3. endpoints    the two ends of every open piece
4. located      each end's position along the route
5. sections     the route between the two positions of each piece
6. merged       union of an athlete's sections per route
7. covered      metres of route ground in the union
8. stats        one row per athlete and route, 0.0 where nothing is covered
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize, spread
from trailcover.operators import corridor, coverage, relevance, routes as routes_op, sections

RADIUS_M = 200.0
TOLERANCE_DEG = 0.001


@dataclass
class CoverageRun:
    """Lazily built stages of one coverage computation.

    ``pairs`` optionally restricts the work to given (activity_id, route_id)
    pairs, as an incremental batch does; by default every activity with a
    track is paired with every route.
    """

    activities: DataFrame
    routes: DataFrame
    athletes: DataFrame | None = None
    pairs: DataFrame | None = None
    radius_m: float = RADIUS_M
    tolerance_deg: float = TOLERANCE_DEG

    def __post_init__(self):
        # Per-track geometry is the heavy work; make sure it is spread over tasks.
        self.activities = spread(self.activities, "id")

    @cached_property
    def route_segments(self) -> DataFrame:
        return materialize(routes_op.route_segments(self.routes))

    @cached_property
    def route_tracks(self) -> DataFrame:
        return materialize(routes_op.route_tracks(self.routes))

    @cached_property
    def scoped_activities(self) -> DataFrame:
        if self.pairs is None:
            return self.activities
        ids = self.pairs.select(F.col("activity_id").alias("id")).distinct()
        return self.activities.join(ids, "id", "left_semi")

    @cached_property
    def relevant(self) -> DataFrame:
        """Relevant (activity_id, route_id) pairs within scope."""
        rel = relevance.relevant_pairs(self.scoped_activities, self.routes, self.radius_m, self.tolerance_deg)
        if self.pairs is not None:
            rel = rel.join(self.pairs.select("activity_id", "route_id"), ["activity_id", "route_id"], "left_semi")
        return materialize(rel)

    @cached_property
    def relevance(self) -> DataFrame:
        """activity_id, route_id, relevant: true and false rows for every pair in scope."""
        if self.pairs is None:
            scope = relevance.all_pairs(self.activities, self.routes)
        else:
            with_track = self.activities.where(F.col("summary_track").isNotNull()).select(
                F.col("id").alias("activity_id"))
            scope = (self.pairs.select("activity_id", "route_id")
                     .join(with_track, "activity_id", "left_semi")
                     .join(self.routes.select(F.col("id").alias("route_id")), "route_id", "left_semi"))
        return (scope.join(self.relevant.withColumn("relevant", F.lit(True)), ["activity_id", "route_id"], "left")
                     .select("activity_id", "route_id", F.coalesce("relevant", F.lit(False)).alias("relevant")))

    @cached_property
    def pieces(self) -> DataFrame:
        return materialize(corridor.corridor_pieces(self.scoped_activities, self.route_segments,
                                                    self.relevant, self.radius_m))

    @cached_property
    def endpoints(self) -> DataFrame:
        return sections.piece_endpoints(self.pieces)

    @cached_property
    def located(self) -> DataFrame:
        return materialize(sections.locate_piece_ends(self.endpoints, self.route_segments))

    @cached_property
    def sections(self) -> DataFrame:
        """Route sections with track, length_m and the end positions in metres."""
        return sections.cut_sections(sections.section_bounds(self.located), self.route_tracks)

    @cached_property
    def section_bounds(self) -> DataFrame:
        """Sections without their tracks: enough for merging and measuring."""
        b = sections.section_bounds(self.located)
        return b.select("activity_id", "route_id", "piece_idx",
                        F.col("lo.frac").alias("start_frac"), F.col("hi.frac").alias("end_frac"),
                        F.col("lo.m").alias("start_m"), F.col("hi.m").alias("end_m"),
                        (F.col("hi.m") - F.col("lo.m")).alias("length_m"))

    @cached_property
    def athlete_sections(self) -> DataFrame:
        return coverage.attribute_sections(self.section_bounds, self.activities)

    @cached_property
    def merged(self) -> DataFrame:
        return materialize(coverage.merge_sections(self.athlete_sections))

    @cached_property
    def covered(self) -> DataFrame:
        """athlete_id, route_id, covered_length for keys with some coverage."""
        return coverage.covered_length(self.merged, self.route_segments)

    @cached_property
    def stats(self) -> DataFrame:
        if self.athletes is None:
            raise ValueError("athletes are needed for the dense statistics")
        return coverage.dense_route_stats(self.covered, self.routes, self.athletes)


def compute_coverage(activities: DataFrame, routes: DataFrame, athletes: DataFrame,
                     radius_m: float = RADIUS_M, tolerance_deg: float = TOLERANCE_DEG) -> DataFrame:
    """route_id, athlete_id, covered_length for every athlete and route."""
    return CoverageRun(activities, routes, athletes, radius_m=radius_m, tolerance_deg=tolerance_deg).stats
