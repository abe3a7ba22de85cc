"""Jobs against their plain-SQL restatements, run in DuckDB on the same tables."""

import os

import duckdb
import pytest

from trailcover.operators import events, ledger, routes
from trailcover.plans import jobs

CASES = {
    "backlog_count": (jobs.backlog_count, ledger.BACKLOG_COUNT_SQL),
    "pending_pairs": (jobs.pending_pairs, ledger.PENDING_PAIRS_SQL),
    "activity_route_pairs": (jobs.activity_route_pairs, ledger.ACTIVITY_ROUTE_PAIRS_SQL),
    "settle_trackless_pairs": (jobs.settle_trackless_pairs, ledger.SETTLE_TRACKLESS_PAIRS_SQL),
    "ledger_integrity": (jobs.ledger_integrity, ledger.LEDGER_INTEGRITY_SQL),
    "classify_webhook_events": (jobs.classify_webhook_events, events.CLASSIFY_WEBHOOK_EVENTS_SQL),
    "route_lengths": (jobs.route_lengths, routes.ROUTE_LENGTHS_SQL),
}


def _norm(rows):
    return sorted(tuple(str(v) if not isinstance(v, (int, bool)) or isinstance(v, bool) else v for v in r)
                  for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    fn, sql = CASES[name]
    con = duckdb.connect()
    for t in ("processing", "activities", "routes", "webhook_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = fn(spark, root)
    cols = got.columns
    got_rows = [tuple(r[c] for c in cols) for r in got.collect()]
    exp = [tuple(r[:len(cols)]) for r in expected]
    assert len(got_rows) == len(exp)
    key = [c for c in cols if c in ("id", "check_name", "seq", "route_id")][:1]
    if key or len(exp) == 1:
        g = {tuple(r[cols.index(k)] for k in key): r for r in got_rows}
        for e in exp:
            k = tuple(e[cols.index(kk)] for kk in key)
            assert k in g
            for a, b in zip(g[k], e):
                if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
                    assert abs(a.replace(tzinfo=None).timestamp() - b.replace(tzinfo=None).timestamp()) < 1
                elif isinstance(a, float):
                    assert a == pytest.approx(b, rel=1e-9, abs=1e-6)
                else:
                    assert a == b
