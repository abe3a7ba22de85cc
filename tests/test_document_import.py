"""Which activities are taken in from documents alone."""

import json
from datetime import datetime

from trailcover import schemas
from trailcover.operators import events
from trailcover.plans.document_import import missing_activities


def document(activity: int, owner: int, day: int = 1, **fields) -> tuple:
    """A made-up document."""
    body = {"id": activity, "athlete": {"id": owner}, "name": f" activity {activity}", "sport_type": "Hike", "distance": 12.5,
            "start_date": "2024-06-30T08:00:00Z",
            "start_latlng": [50.5, 1.25], "map": {"summary_polyline": "_p~iF~ps|U_ulLnnqC"}} | fields
    return activity, datetime(2024, 7, day), json.dumps(body)


def deletion(seq: int, activity: int, owner: int) -> tuple:
    return seq, json.dumps({"object_type": "activity", "object_id": activity, "aspect_type": "delete", "owner_id": owner,
                            "subscription_id": 1, "event_time": 1_717_200_000, "updates": {}})


def test_missing_activities(spark):
    documents = spark.createDataFrame([
        document(1, 10), document(1, 10),                                     # a copy
        document(2, 99),                                                      # no athlete
        document(3, 10), document(4, 10),                                     # deleted by the owner, and by somebody else
        document(5, 10), document(5, 20, 3, name="later"), document(5, 10, 9, distance="far"),  # the last cannot be read
        document(50, 10, name="stored already")], schemas.ACTIVITY_DOCS)
    stored = spark.createDataFrame([(50, 10, "stored") + (None,) * 13], schemas.ACTIVITIES)
    athletes = spark.createDataFrame([(10,), (20,)], "id long")
    log = spark.createDataFrame([deletion(1, 3, 10), deletion(2, 4, 20)], schemas.WEBHOOK_EVENTS)
    classified = events.classify_events(events.parse_events(log))
    added = missing_activities(stored, athletes, classified, documents)
    rows = {r.id: r for r in added.collect()}
    assert {i: (r.athlete_id, r.name) for i, r in rows.items()} == {1: (10, " activity 1"), 4: (10, " activity 4"), 5: (20, "later")}
    first = rows[1]
    assert (first.activity_type, first.distance, tuple(first.start_latlng), tuple(first.end_latlng)) == ("Hike", 12.5, (1.25, 50.5), (0, 0))
    assert [tuple(p) for p in first.summary_track] == [(-120.2, 38.5), (-120.95, 40.7)]
    assert missing_activities(stored.unionByName(added), athletes, classified, documents).isEmpty()
