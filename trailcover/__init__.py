"""Route coverage on Spark.

Measures how much of each long-distance route each athlete has travelled.
Activity tracks are matched to nearby routes with grid-keyed spatial joins,
clipped to a corridor around the route, cut into pieces, projected onto the
route and merged per athlete so that repeated ground counts once.  A second
family of jobs applies a log of change events (creates, renames, deletes,
deauthorisations) to the stored activity table.

Every job is a function from DataFrames to DataFrames; nothing is collected
to the driver.
"""

__all__ = ["schemas", "session"]
