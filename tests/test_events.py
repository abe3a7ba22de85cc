"""Event typing and classification on hand-written bodies.

All bodies below are made up for the test; ids and names are invented.
"""

import pytest

from trailcover import schemas
from trailcover.operators import  events

BODIES = [
    (1, '{"object_type":"activity","object_id":11,"aspect_type":"create","owner_id":1,"updates":{}}', "create_activity", None),
    (2, '{"object_type":"activity","object_id":11,"aspect_type":"update","owner_id":1,"updates":{"title":"t"}}', "update_activity", None),
    (3, '{"object_type":"activity","object_id":11,"aspect_type":"update","owner_id":1,"updates":{"title":5,"type":"Ride"}}', None, "bad_update"),
    (101, '{"object_type":"activity","object_id":11,"aspect_type":"delete","owner_id":1} xyz', None, "malformed"),
    (102, '{"object_type":"activity","object_id":11,"aspect_type":"delete","owner_id":1} {}', None, "malformed"),
    (103, '{"object_type":"activity","object_id":11,"aspect_type":"delete","owner_id":1}] {}', None, "malformed"),
    (104, '{"object_type":"activity","object_id":11,"aspect_type":"delete","owner_id":null}', None, "malformed"),
    (105, ' {"object_type":"activity","object_id":11,"aspect_type":"delete","owner_id":1,"updates":null} ', "delete_activity", None),
    (4, '{"object_type":"activity","object_id":11,"aspect_type":"update","owner_id":1,"updates":{"title":null}}', None, "bad_update"),
    (5, '{"object_type":"activity","object_id":11,"aspect_type":"update","owner_id":1,"updates":{"private":"yes"}}', "update_activity", None),
    (6, '{"object_type":"athlete","object_id":1,"aspect_type":"update","owner_id":1,"updates":{"authorized":"false"}}', "deauthorize_athlete", None),
    (7, '{"object_type":"athlete","object_id":1,"aspect_type":"update","owner_id":1,"updates":{"authorized":false}}', None, "bad_deauth"),
    (8, '{"object_type":"athlete","object_id":1,"aspect_type":"update","owner_id":2,"updates":{"authorized":"false"}}', None, "bad_deauth"),
    (9, '{"object_type":"club","object_id":1,"aspect_type":"update","owner_id":1,"updates":{}}', None, "unsupported"),
    (10, '{"object_type":"athlete","object_id":1,"aspect_type":"create","owner_id":1,"updates":{}}', None, "unsupported"),
    (11, '{"object_type":"activity","object_id":"11","aspect_type":"delete","owner_id":1}', None, "malformed"),
    (12, '{"object_type":"activity","object_id":11,"aspect_ty', None, "malformed"),
    (13, '[1, 2]', None, "malformed"),
    (14, '{"object_type":"activity","object_id":11,"aspect_type":"delete","owner_id":1,"extra":{"x":[1,2]}}', "delete_activity", None),
    (15, '{"object_type":"athlete","object_id":1,"aspect_type":"update","owner_id":1,"updates":{"authorized":"False"}}', None, "bad_deauth"),
    (16, '{"object_type":"activity","object_id":11.0,"aspect_type":"delete","owner_id":1}', None, "malformed"),
]


@pytest.fixture(scope="module")
def classified(spark):
    raw = spark.createDataFrame([(s, b) for s, b, _, _ in BODIES], schemas.WEBHOOK_EVENTS)
    return events.classify_events(events.parse_events(raw))


def test_classification(classified):
    got = {r.seq: (r.action, r.reject_reason) for r in classified.select("seq", "action", "reject_reason").collect()}
    for seq, _, action, reason in BODIES:
        assert got[seq] == (action, reason), seq


def test_update_fields(spark):
    raw = spark.createDataFrame([(s, b) for s, b, _, _ in BODIES], schemas.WEBHOOK_EVENTS)
    rows = {r.seq: r for r in events.extract_updates(events.parse_events(raw)).collect()}
    assert rows[2].title == "t" and not rows[2].title_error
    assert rows[3].title is None and rows[3].title_error and rows[3].activity_type == "Ride"
    assert rows[4].title_error
    assert rows[5].has_private and rows[5].title is None


def test_deauth_reasons(spark):
    raw = spark.createDataFrame([(s, b) for s, b, _, _ in BODIES], schemas.WEBHOOK_EVENTS)
    rows = {r.seq: r.reason for r in events.validate_deauth(events.parse_events(raw)).collect()}
    assert rows == {6: None, 7: "authorized_not_string", 8: "owner_mismatch", 15: "authorized_not_false"}
