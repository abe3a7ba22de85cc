"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds the input tables as ``<name>.parquet``.  These jobs return
what they compute; ``trailcover.plans.service`` stores a whole new snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcover import schemas
from trailcover.functions.frames import materialize, where_computed
from trailcover.functions.simplify import simplify_col
from trailcover.functions.tracks import track_length_m
from trailcover.operators import changes, docs, events, heatmap, ledger, relevance, routes as routes_op
from trailcover.operators.grid import broadcast_if_small
from trailcover.plans import analytics
from trailcover.plans.coverage import CoverageRun
from trailcover.sources.tables import scan_table

# Default time stamps for jobs that claim or queue ledger rows: the snapshot
# time of the stored tables.
SNAPSHOT_TIME = datetime(2024, 6, 1)


def _t(spark, root, *names):
    return [scan_table(spark, root, n) for n in names]


# Coverage stages already materialised for a (session, data folder, settings).
# The inputs of a folder are one immutable snapshot, so reports over the same
# folder in one session reuse the stored stages instead of recomputing them.
_RUNS: dict = {}


def coverage_run(spark: SparkSession, root: str, **kw) -> CoverageRun:
    key = (id(spark), spark.sparkContext.applicationId, root, tuple(sorted(kw.items())))
    if key not in _RUNS:
        acts, rts, ath = _t(spark, root, "activities", "routes", "athletes")
        _RUNS[key] = CoverageRun(acts, rts, ath, **kw)
    return _RUNS[key]


# ---- coverage stages -------------------------------------------------------

def compute_coverage(spark, root):
    return coverage_run(spark, root).stats


def covered_length(spark, root):
    return coverage_run(spark, root).covered.select("athlete_id", "route_id", "covered_length")


def merged_sections(spark, root):
    return coverage_run(spark, root).merged.select(
        "athlete_id", "route_id", "interval_idx", "start_frac", "end_frac")


def route_sections(spark, root):
    return coverage_run(spark, root).sections.select(
        "activity_id", "route_id", "piece_idx", "start_frac", "end_frac", "section_track", "length_m")


def athlete_sections(spark, root):
    return coverage_run(spark, root).athlete_sections.select(
        "athlete_id", "route_id", "activity_id", "piece_idx", "start_frac", "end_frac")


def locate_piece_ends(spark, root):
    return coverage_run(spark, root).located.select("activity_id", "route_id", "piece_idx", "end_idx", "frac")


def piece_endpoints(spark, root):
    return coverage_run(spark, root).endpoints


def corridor_pieces(spark, root):
    return coverage_run(spark, root).pieces.select("activity_id", "route_id", "piece_idx", "piece_track")


def route_relevance(spark, root):
    return coverage_run(spark, root).relevance


def relevance_exact_vs_simplified(spark, root):
    acts, rts = _t(spark, root, "activities", "routes")
    return relevance.relevance_exact_vs_simplified(acts, rts)


def simplify_tracks(spark, root, tolerance_deg: float = 0.001):
    acts, rts = _t(spark, root, "activities", "routes")
    r = rts.select(F.lit("route").alias("kind"), F.col("id").alias("id"), simplify_col("track", tolerance_deg).alias("track"))
    a = acts.where(F.col("summary_track").isNotNull()).select(
        F.lit("activity").alias("kind"), F.col("id").cast("string").alias("id"),
        simplify_col("summary_track", tolerance_deg).alias("track"))
    return r.unionByName(a).select("kind", "id", "track", F.size("track").cast("int").alias("n_points"))


def route_lengths(spark, root):
    (rts,) = _t(spark, root, "routes")
    return routes_op.route_lengths(rts)


def route_cumulative_lengths(spark, root):
    (rts,) = _t(spark, root, "routes")
    return routes_op.route_vertices(rts)


def activity_track_lengths(spark, root):
    (acts,) = _t(spark, root, "activities")
    t = F.col("summary_track")
    return acts.select("id", "athlete_id", F.coalesce(F.size(t), F.lit(0)).cast("int").alias("n_points"),
                       track_length_m(t).alias("track_m"), "distance").select(
        "id", "athlete_id", F.when(F.col("n_points") < 0, 0).otherwise(F.col("n_points")).cast("int").alias("n_points"),
        "track_m", "distance",
        F.when(F.col("distance") == 0, None).otherwise(F.try_divide("track_m", "distance")).alias("ratio"))


# ---- reports -----------------------------------------------------------------

def route_leaderboard(spark, root):
    return analytics.route_leaderboard(coverage_run(spark, root))


def route_completion(spark, root):
    return analytics.route_completion(coverage_run(spark, root))


def athlete_progress(spark, root):
    return analytics.athlete_progress(coverage_run(spark, root))


def route_popularity(spark, root):
    return analytics.route_popularity(coverage_run(spark, root))


def route_sections_by_sport(spark, root):
    return analytics.route_sections_by_sport(coverage_run(spark, root))


def route_trips(spark, root):
    return analytics.route_trips(coverage_run(spark, root))


def stale_route_stats(spark, root):
    (acts,) = _t(spark, root, "activities")
    gone = materialize(changes.deleted_activities(acts, _classified(spark, root)))
    return analytics.stale_route_stats(coverage_run(spark, root), gone)


def track_heatmap(spark, root, zoom: int = 14):
    (acts,) = _t(spark, root, "activities")
    return heatmap.track_heatmap(acts, zoom)


def coverage_as_of(spark, root, as_of: str = "2022-01-01 00:00:00"):
    return analytics.coverage_as_of(coverage_run(spark, root), as_of).select(
        "athlete_id", "route_id", "covered_length")


def coverage_growth_by_month(spark, root):
    return analytics.coverage_growth_by_month(coverage_run(spark, root))


def route_segment_heat(spark, root):
    return analytics.route_segment_heat(coverage_run(spark, root))


def new_ground_per_activity(spark, root):
    return analytics.new_ground_per_activity(coverage_run(spark, root))


def uncovered_stretches(spark, root):
    return analytics.uncovered_stretches(coverage_run(spark, root))


def approx_route_athletes(spark, root):
    return analytics.approx_route_athletes(coverage_run(spark, root))


def approx_covered_length(spark, root):
    return analytics.approx_covered_length(coverage_run(spark, root))


# ---- events and documents --------------------------------------------------

def _classified(spark, root):
    (raw,) = _t(spark, root, "webhook_events")
    return events.classify_events(events.parse_events(raw))


def parse_webhook_events(spark, root):
    (raw,) = _t(spark, root, "webhook_events")
    return events.parse_events(raw).drop("v", "body")


def classify_webhook_events(spark, root):
    return _classified(spark, root).select("seq", "action", "reject_reason")


def extract_update_fields(spark, root):
    (raw,) = _t(spark, root, "webhook_events")
    return events.extract_updates(events.parse_events(raw))


def validate_deauthorizations(spark, root):
    (raw,) = _t(spark, root, "webhook_events")
    return events.validate_deauth(events.parse_events(raw))


def event_outcome_counts(spark, root):
    return events.event_outcome_counts(_classified(spark, root))


def parse_activity_docs(spark, root):
    (d,) = _t(spark, root, "activity_docs")
    return docs.parse_documents(d).select(
        "activity_id", "fetched_at", "id", "athlete_id", "name", "distance", "moving_time", "elapsed_time",
        "sport_type", "start_date", "summary_polyline", "start_latlng", "end_latlng", "ok")


def decode_summary_polylines(spark, root):
    (d,) = _t(spark, root, "activity_docs")
    p = where_computed(docs.parse_documents(d), F.col("ok")).dropDuplicates(["activity_id", "fetched_at"])
    dec = docs.decode_polylines(p.select("activity_id", "fetched_at", "summary_polyline"),
                                ["activity_id", "fetched_at"])
    return dec.select("activity_id", "fetched_at", "track",
                      F.coalesce(F.size("track"), F.lit(0)).cast("int").alias("n_points")).select(
        "activity_id", "fetched_at", "track",
        F.when(F.col("n_points") < 0, 0).otherwise(F.col("n_points")).cast("int").alias("n_points"))


def _enriched(spark, root, classified=None):
    d, ath = _t(spark, root, "activity_docs", "athletes")
    c = classified if classified is not None else materialize(_classified(spark, root))
    # Only the documents of created activities are worth parsing.
    created = where_computed(c, F.col("action") == "create_activity").select(F.col("object_id").alias("activity_id"))
    return docs.enrich_creates(c, docs.parse_documents(d.join(broadcast_if_small(created, changes.MAX_BROADCAST_IDS), "activity_id", "left_semi")), ath)


def enrich_create_events(spark, root):
    return _enriched(spark, root)


def insert_new_activities(spark, root):
    (acts,) = _t(spark, root, "activities")
    cand = _enriched(spark, root).where("status = 'ok'").select("seq", *schemas.ACTIVITY_COLUMNS)
    return changes.insert_if_absent(acts, cand)


def patch_activities(spark, root):
    (acts,) = _t(spark, root, "activities")
    return changes.patch_activities(acts, _classified(spark, root))


def delete_activities(spark, root):
    acts, proc = _t(spark, root, "activities", "processing")
    gone = changes.deleted_activities(acts, _classified(spark, root))
    counts = proc.groupBy(F.col("activity_id").alias("id")).agg(F.count("*").alias("ledger_rows"))
    return (gone.join(counts, "id", "left")
                .select("id", "athlete_id", "first_seq", F.coalesce("ledger_rows", F.lit(0)).alias("ledger_rows")))


def erase_deauthorized_athletes(spark, root):
    ath, acts, proc = _t(spark, root, "athletes", "activities", "processing")
    ids = changes.valid_deauthorizations(_classified(spark, root))
    kept = changes.erase_athletes(ath, acts, proc, ids)
    rows = []
    for name, before in (("athletes", ath), ("activities", acts), ("processing", proc)):
        b = before.agg(F.count("*").alias("b"))
        k = kept[name].agg(F.count("*").alias("k"))
        rows.append(b.crossJoin(k).select(F.lit(name).alias("table_name"),
                                          (F.col("b") - F.col("k")).alias("removed"), F.col("k").alias("kept")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def apply_webhook_events(spark, root):
    acts, ath = _t(spark, root, "activities", "athletes")
    c = materialize(_classified(spark, root))
    out = changes.apply_events(acts, ath, c, _enriched(spark, root, c))
    return out["activities"].select(*schemas.ACTIVITY_COLUMNS)


def activity_versions(spark, root):
    acts, ath = _t(spark, root, "activities", "athletes")
    c = materialize(_classified(spark, root))
    return changes.activity_versions(acts, ath, c, _enriched(spark, root, c))


def end_to_end_coverage(spark, root):
    acts, ath, rts = _t(spark, root, "activities", "athletes", "routes")
    c = materialize(_classified(spark, root))
    out = changes.apply_events(acts, ath, c, _enriched(spark, root, c))
    new_acts = materialize(out["activities"].select(*schemas.ACTIVITY_COLUMNS))
    return CoverageRun(new_acts, rts, out["athletes"]).stats


# ---- ledger ----------------------------------------------------------------

def backlog_count(spark, root):
    (proc,) = _t(spark, root, "processing")
    return ledger.backlog_count(proc)


def pending_pairs(spark, root, ids=None):
    (proc,) = _t(spark, root, "processing")
    return ledger.pending_pairs(proc, ledger.ids_frame(spark, ids))


def oldest_pending(spark, root, n: int = 10, as_of=SNAPSHOT_TIME):
    (proc,) = _t(spark, root, "processing")
    return ledger.oldest_pending(proc, n, as_of)


def mark_processed(spark, root, ids=None):
    (proc,) = _t(spark, root, "processing")
    return ledger.mark_processed(proc, ledger.ids_frame(spark, ids))


def stalled_pairs(spark, root, as_of=None, timeout_s: int = 3600):
    (proc,) = _t(spark, root, "processing")
    return ledger.stalled_pairs(proc, as_of, timeout_s)


def seed_processing_ledger(spark, root, as_of=SNAPSHOT_TIME):
    proc, acts, rts = _t(spark, root, "processing", "activities", "routes")
    return ledger.seed_ledger(proc, acts, rts, as_of)


def activity_route_pairs(spark, root):
    proc, acts, rts = _t(spark, root, "processing", "activities", "routes")
    return ledger.activity_route_pairs(proc, acts, rts)


def ledger_integrity(spark, root):
    proc, acts, rts = _t(spark, root, "processing", "activities", "routes")
    return ledger.ledger_integrity(proc, acts, rts)


def settle_trackless_pairs(spark, root):
    proc, acts = _t(spark, root, "processing", "activities")
    trackless = acts.where(F.col("summary_track").isNull()).select(F.col("id").alias("activity_id"), "athlete_id")
    return proc.where(~F.col("processed")).join(trackless, "activity_id").select(
        "id", "activity_id", "route_id", "athlete_id")


def _pending_with_relevance(spark, root):
    # A pair's relevance and sections do not depend on which other pairs are
    # in scope, so whole-ledger jobs read them from the shared snapshot stages.
    proc, acts, rts = _t(spark, root, "processing", "activities", "routes")
    pend = proc.where(~F.col("processed")).select("id", "activity_id", "route_id")
    return pend, acts, rts, coverage_run(spark, root)


def settle_irrelevant_pairs(spark, root):
    pend, acts, rts, run = _pending_with_relevance(spark, root)
    return pend.join(run.relevance.where(~F.col("relevant")), ["activity_id", "route_id"]).select(
        "id", "activity_id", "route_id")


def relevant_pending_pairs(spark, root):
    pend, acts, rts, run = _pending_with_relevance(spark, root)
    a = acts.select(F.col("id").alias("activity_id"), "athlete_id",
                    F.size("summary_track").cast("int").alias("n_activity_points"))
    r = rts.select(F.col("id").alias("route_id"), F.size("track").cast("int").alias("n_route_points"))
    return (pend.join(run.relevant, ["activity_id", "route_id"]).join(a, "activity_id").join(r, "route_id")
                .select("id", "activity_id", "route_id", "athlete_id", "n_activity_points", "n_route_points"))


def _pair_outcomes(proc: DataFrame, acts: DataFrame, rts: DataFrame, run: CoverageRun) -> DataFrame:
    a = acts.select(F.col("id").alias("activity_id"), F.col("summary_track").isNotNull().alias("_has_track"))
    r = rts.select(F.col("id").alias("route_id"), F.lit(True).alias("_route"))
    rel = run.relevant.withColumn("_rel", F.lit(True))
    secs = run.section_bounds.groupBy("activity_id", "route_id").agg(
        F.count("*").cast("int").alias("sections"), F.sum("length_m").alias("section_m"))
    j = (proc.join(a, "activity_id", "left").join(r, "route_id", "left")
             .join(rel, ["activity_id", "route_id"], "left").join(secs, ["activity_id", "route_id"], "left"))
    outcome = (F.when(F.col("_has_track").isNull() | F.col("_route").isNull(), "missing")
                .when(~F.col("_has_track"), "trackless")
                .when(F.col("_rel").isNull(), "irrelevant")
                .when(F.col("sections").isNull(), "no_section").otherwise("covered"))
    return j.select("id", "activity_id", "route_id", outcome.alias("outcome"),
                    F.coalesce("sections", F.lit(0)).cast("int").alias("sections"),
                    F.coalesce("section_m", F.lit(0.0)).alias("section_m"))


def pair_outcomes(spark, root):
    proc, acts, rts = _t(spark, root, "processing", "activities", "routes")
    return _pair_outcomes(proc, acts, rts, coverage_run(spark, root))


def run_summary(spark, root):
    proc, acts, rts, ath = _t(spark, root, "processing", "activities", "routes", "athletes")
    pend = proc.where(~F.col("processed"))
    run = coverage_run(spark, root)
    out = _pair_outcomes(pend, acts, rts, run)
    pieces = run.pieces.join(pend.select("activity_id", "route_id"), ["activity_id", "route_id"])
    n_ath = ath.agg(F.count("*").alias("na"))
    n_rt = rts.agg(F.count("*").alias("nr"))
    o = out.agg(
        F.count("*").alias("pending"),
        F.count_if(F.col("outcome") == "missing").alias("missing"),
        F.count_if(F.col("outcome") == "trackless").alias("trackless"),
        F.count_if(F.col("outcome").isin("no_section", "covered")).alias("relevant"),
        F.count_if(F.col("outcome") == "irrelevant").alias("irrelevant"),
        F.sum("sections").alias("sections"))
    p = pieces.agg(F.count("*").alias("pieces"))
    return (o.crossJoin(p).crossJoin(n_ath).crossJoin(n_rt)
             .select("pending", "missing", "trackless",
                     (F.col("pending") - F.col("missing") - F.col("trackless")).alias("assessed"),
                     "relevant", "irrelevant", "pieces", F.coalesce("sections", F.lit(0)).cast("long").alias("sections"),
                     (F.col("na") * F.col("nr")).alias("statistics"), F.col("pending").alias("finished")))


def validate_input_tables(spark, root):
    out = None
    for name, schema in schemas.INPUTS.items():
        df = scan_table(spark, root, name)
        key = schema.fields[0].name
        req = schemas.REQUIRED[name]
        base = df.agg(F.count("*").alias("rows"), F.count_if(F.col(key).isNull()).alias("null_key"),
                      F.count_if(F.greatest(*[F.col(c).isNull() for c in req]) if len(req) > 1
                                 else F.col(req[0]).isNull()).alias("null_required"))
        dk = (df.where(F.col(key).isNotNull()).groupBy(key).count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_key")))
        dr = (df.groupBy(*df.columns).count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("duplicate_rows")))
        row = base.crossJoin(dk).crossJoin(dr).select(
            F.lit(name).alias("table_name"), "rows", "null_key", F.col("duplicate_key").cast("long"),
            F.col("duplicate_rows").cast("long"), "null_required")
        out = row if out is None else out.unionByName(row)
    return out


def unsupported_tracks(spark, root):
    acts, rts = _t(spark, root, "activities", "routes")

    def issues(t, ends=None):
        anti = F.exists(F.sequence(F.lit(1), F.greatest(F.size(t) - 1, F.lit(1))),
                        lambda i: (i < F.size(t)) & (F.abs(F.get(t, i)["lon"] - F.get(t, i - 1)["lon"]) > 180))
        polar = F.exists(t, lambda p: F.abs(p["lat"]) > 85)
        degenerate = F.size(F.array_distinct(t)) < 2
        null_island = F.exists(t, lambda p: (p["lon"] == 0) & (p["lat"] == 0))
        if ends is not None:
            null_island = null_island | ends
        return F.filter(F.array(F.when(anti, F.lit("antimeridian")), F.when(degenerate, F.lit("degenerate")),
                                F.when(null_island, F.lit("null_island")), F.when(polar, F.lit("polar"))),
                        lambda x: x.isNotNull())

    def zero(c):
        return (F.col(c)["lon"] == 0) & (F.col(c)["lat"] == 0)

    r = rts.select(F.lit("route").alias("kind"), F.col("id").alias("id"), issues(F.col("track")).alias("issues"))
    a = acts.where(F.col("summary_track").isNotNull()).select(
        F.lit("activity").alias("kind"), F.col("id").cast("string").alias("id"),
        issues(F.col("summary_track"), zero("start_latlng") | zero("end_latlng")).alias("issues"))
    return r.unionByName(a).where(F.size("issues") > 0)
