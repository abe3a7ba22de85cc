"""Creates whose document comes a run late end up as if it had been in time."""

import json
from datetime import datetime

import pytest

from trailcover import schemas
from trailcover.plans.event_log import apply_log, create_outcomes


def event(seq: int, kind: str, activity: int, owner: int, **updates) -> tuple:
    """A made-up event body."""
    what, aspect = ("athlete", "update") if kind == "leave" else ("activity", kind)
    body = {"object_type": what, "object_id": owner if kind == "leave" else activity, "aspect_type": aspect, "owner_id": owner,
            "subscription_id": 1, "event_time": 1_717_200_000 + seq, "updates": {"authorized": "false"} if kind == "leave" else updates}
    return seq, json.dumps(body)


LOG = [event(1, "create", 1, 10), event(2, "create", 2, 10), event(3, "update", 2, 10, title="New name"), event(4, "create", 3, 10),
       event(5, "delete", 3, 10), event(6, "create", 4, 99), event(7, "create", 50, 10), event(8, "create", 5, 20), event(9, "leave", 0, 20),
       event(10, "create", 6, 20), event(11, "create", 7, 10)]
WANT = {2: ("completed", True, "New name"), 4: ("completed", False, None), 6: ("unknown_owner", False, None), 7: ("repeated", False, None),
        8: ("completed", False, None), 10: ("unknown_owner", False, None), 11: ("waiting", False, None)}


@pytest.fixture(scope="module")
def tables(spark, data_root):
    """A stored activity 50, athletes 10 and 20, and documents of all activities but 7; that of 1 alone is in time."""
    template = spark.read.parquet(f"{data_root}/sf0.001/activity_docs.parquet").collect()
    body = next(b for b in (r.body for r in template) if b.endswith("}") and isinstance(json.loads(b).get("athlete"), dict)
                and all(isinstance(json.loads(b).get(k), t) for k, t in (("name", str), ("distance", float), ("moving_time", int))))
    document = lambda i: (i, datetime(2024, 7, 1), json.dumps(json.loads(body) | {"id": i, "name": f"activity {i}"}))
    documents = spark.createDataFrame([document(i) for i in (1, 2, 3, 4, 5, 6, 50)], schemas.ACTIVITY_DOCS)
    stored = spark.createDataFrame([(50, 10, "stored") + (None,) * 13], schemas.ACTIVITIES)
    return stored, spark.createDataFrame([(10,), (20,)], "id long"), spark.createDataFrame(LOG, schemas.WEBHOOK_EVENTS), documents


def test_late_documents(spark, tables):
    stored, athletes, log, documents = tables
    in_time = apply_log(stored, athletes, log, documents)
    want = sorted(map(str, in_time.activities.collect()))
    assert len(want) == 3

    first = apply_log(stored, athletes, log, documents.where("activity_id = 1"))
    assert {r.id for r in first.activities.collect()} == {1, 50}
    second = apply_log(first.activities, first.athletes, log.limit(0), documents, first.waiting)
    assert sorted(map(str, second.activities.collect())) == want
    assert {r.id for r in second.athletes.collect()} == {10}
    assert {r.id for r in second.waiting.activities.collect()} == {7}

    late = first.classified.join(first.enriched.where("status = 'no_document'"), "seq", "left_semi")
    late = late.selectExpr("seq", "object_id AS activity_id", "owner_id")
    found = {r.seq: (r.outcome, r.current, r.name) for r in create_outcomes(second, late).collect()}
    assert found == WANT

    # A further run without news changes nothing.
    third = apply_log(second.activities, second.athletes, log.limit(0), documents, second.waiting)
    assert sorted(map(str, third.activities.collect())) == want
