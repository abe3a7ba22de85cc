"""Typing and classifying raw change events.

Each raw body is parsed once into a VARIANT.  Types are checked on the
variant itself, so a JSON ``false`` is never read as the string "false" and
``5`` is never read as "5".  Every check is a plain SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import where_computed

INTEGER_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"

# The four accepted (object_type, aspect_type) combinations and their action.
ACTIONS = {
    ("activity", "create"): "create_activity",
    ("activity", "update"): "update_activity",
    ("activity", "delete"): "delete_activity",
    ("athlete", "update"): "deauthorize_athlete",
}


# Plain SQL (DuckDB JSON functions) restating the classification, used to check it.
CLASSIFY_WEBHOOK_EVENTS_SQL = """
WITH t AS (
  SELECT seq, body FROM webhook_events WHERE coalesce(json_valid(body), false)
), o AS (
  SELECT seq, body FROM t WHERE json_type(body) = 'OBJECT'
), v AS (
  SELECT seq, body,
      coalesce(json_type(body, '$.object_type') = 'VARCHAR', true)
      AND coalesce(json_type(body, '$.aspect_type') = 'VARCHAR', true)
      AND coalesce(json_type(body, '$.object_id') IN ('BIGINT', 'UBIGINT'), true)
      AND coalesce(json_type(body, '$.owner_id') IN ('BIGINT', 'UBIGINT'), true)
      AND coalesce(json_type(body, '$.subscription_id') IN ('BIGINT', 'UBIGINT'), true)
      AND coalesce(json_type(body, '$.event_time') IN ('BIGINT', 'UBIGINT'), true)
      AND coalesce(json_type(body, '$.updates') IN ('OBJECT', 'NULL'), true) AS ok
  FROM o
), p AS (
  SELECT e.seq, v.body, coalesce(v.ok, false) AS ok
  FROM webhook_events e LEFT JOIN v ON v.seq = e.seq
), f AS (
  SELECT seq, ok,
    CASE WHEN ok THEN coalesce(json_extract_string(body, '$.object_type'), '') END AS object_type,
    CASE WHEN ok THEN coalesce(json_extract_string(body, '$.aspect_type'), '') END AS aspect_type,
    CASE WHEN ok THEN coalesce(CAST(json_extract(body, '$.object_id') AS BIGINT), 0) END AS object_id,
    CASE WHEN ok THEN coalesce(CAST(json_extract(body, '$.owner_id') AS BIGINT), 0) END AS owner_id,
    CASE WHEN ok THEN json_type(body, '$.updates.title') END AS title_t,
    CASE WHEN ok THEN json_type(body, '$.updates.type') END AS type_t,
    CASE WHEN ok THEN json_type(body, '$.updates.authorized') END AS auth_t,
    CASE WHEN ok THEN json_extract_string(body, '$.updates.authorized') END AS auth
  FROM p
), k AS (
  SELECT *, CASE
      WHEN object_type = 'activity' AND aspect_type = 'create' THEN 'create_activity'
      WHEN object_type = 'activity' AND aspect_type = 'update' THEN 'update_activity'
      WHEN object_type = 'activity' AND aspect_type = 'delete' THEN 'delete_activity'
      WHEN object_type = 'athlete' AND aspect_type = 'update' THEN 'deauthorize_athlete' END AS kind
  FROM f
), r AS (
  SELECT seq, kind, CASE
      WHEN NOT ok THEN 'malformed'
      WHEN kind IS NULL THEN 'unsupported'
      WHEN kind = 'update_activity' AND ((title_t IS NOT NULL AND title_t <> 'VARCHAR')
                                         OR (type_t IS NOT NULL AND type_t <> 'VARCHAR')) THEN 'bad_update'
      WHEN kind = 'deauthorize_athlete' AND NOT coalesce(auth_t = 'VARCHAR' AND auth = 'false'
                                                         AND owner_id = object_id, false) THEN 'bad_deauth'
    END AS reject_reason
  FROM k
)
SELECT seq, CASE WHEN reject_reason IS NULL THEN kind END AS action, reject_reason FROM r
"""


# SQL text: the body as a variant, NULL unless it is a single JSON value.  The
# parser ignores what follows the first value, so the body is parsed as the only
# element of an array and as a member of an object: no text can follow in both.
PARSED_BODY = ("CASE WHEN try_parse_json(concat('{\"b\":', body, '}')) IS NOT NULL "
               "AND variant_get(try_parse_json(concat('[', body, ']')), '$[1]', 'variant') IS NULL "
               "THEN variant_get(try_parse_json(concat('[', body, ']')), '$[0]', 'variant') END")


def vtype(path: str, v: str = "v") -> str:
    """SQL text: the JSON type name of the value at ``path``, NULL when absent."""
    return f"schema_of_variant(variant_get({v}, '{path}', 'variant'))"


def present(path: str, v: str = "v") -> str:
    """SQL text: the key at ``path`` exists (a JSON null counts as present)."""
    return f"(variant_get({v}, '{path}', 'variant') IS NOT NULL)"


def _ok_if(path: str, cond: str) -> str:
    # Absent keys keep their defaults; anything else, null too, must pass.
    return f"({vtype(path)} IS NULL OR {cond})"


def parse_events(raw: DataFrame) -> DataFrame:
    """Type every raw event body into the seven event fields.

    Returns seq, body, v (the parsed variant), the seven fields and ok.  A
    body is valid when it is one JSON object whose known keys, where
    present, have the right JSON type; unknown keys are ignored.  Invalid
    rows keep NULL fields and ok = false.
    """
    df = raw.selectExpr("seq", "body", f"{PARSED_BODY} AS v")
    checks = [
        "v IS NOT NULL", "schema_of_variant(v) LIKE 'OBJECT%'",
        _ok_if("$.object_type", f"{vtype('$.object_type')} = 'STRING'"),
        _ok_if("$.aspect_type", f"{vtype('$.aspect_type')} = 'STRING'"),
        _ok_if("$.object_id", f"{vtype('$.object_id')} IN {INTEGER_TYPES}"),
        _ok_if("$.owner_id", f"{vtype('$.owner_id')} IN {INTEGER_TYPES}"),
        _ok_if("$.subscription_id", f"{vtype('$.subscription_id')} IN {INTEGER_TYPES}"),
        _ok_if("$.event_time", f"{vtype('$.event_time')} IN {INTEGER_TYPES}"),
        _ok_if("$.updates", f"({vtype('$.updates')} = 'VOID' OR {vtype('$.updates')} LIKE 'OBJECT%')"),
    ]
    ok = "coalesce(" + " AND ".join(checks) + ", false)"
    df = df.selectExpr("seq", "body", "v", f"{ok} AS ok")

    def field(path, sql_type, default):
        return f"CASE WHEN ok THEN coalesce(try_variant_get(v, '{path}', '{sql_type}'), {default}) END"

    updates = ("CASE WHEN ok THEN CASE WHEN variant_get(v, '$.updates', 'variant') IS NULL "
               "OR is_variant_null(variant_get(v, '$.updates', 'variant')) THEN '{}' "
               "ELSE to_json(variant_get(v, '$.updates', 'variant')) END END")
    return df.selectExpr(
        "seq", "body", "CASE WHEN ok THEN v END AS v",
        f"{field('$.object_type', 'string', chr(39) * 2)} AS object_type",
        f"{field('$.object_id', 'bigint', '0')} AS object_id",
        f"{field('$.aspect_type', 'string', chr(39) * 2)} AS aspect_type",
        f"{updates} AS updates",
        f"{field('$.owner_id', 'bigint', '0')} AS owner_id",
        f"{field('$.subscription_id', 'bigint', '0')} AS subscription_id",
        f"{field('$.event_time', 'bigint', '0')} AS event_time",
        "ok")


def extract_updates(parsed: DataFrame) -> DataFrame:
    """Title and type changes of activity update events.

    Each of ``title`` and ``type`` is absent (NULL, no error), a string
    value, or an error when present with any other JSON type (including
    null).  ``private`` of any type is accepted and never applied.
    """
    u = where_computed(parsed, F.expr("ok AND object_type = 'activity' AND aspect_type = 'update'"))

    def one(key, out, err):
        path = f"$.updates.{key}"
        return [f"CASE WHEN {vtype(path)} = 'STRING' THEN variant_get(v, '{path}', 'string') END AS {out}",
                f"({present(path)} AND coalesce({vtype(path)}, '') <> 'STRING') AS {err}"]

    return u.selectExpr("seq", "object_id AS activity_id", "owner_id",
                        *one("title", "title", "title_error"), *one("type", "activity_type", "type_error"),
                        f"{present('$.updates.private')} AS has_private")


def validate_deauth(parsed: DataFrame) -> DataFrame:
    """Athlete update events with whether each is a valid deauthorisation.

    Valid exactly when updates.authorized is the JSON string "false" and
    the owner equals the object; otherwise the first failing reason.
    """
    a = parsed.where("ok AND object_type = 'athlete' AND aspect_type = 'update'")
    path = "$.updates.authorized"
    reason = (f"CASE WHEN NOT {present(path)} THEN 'authorized_absent' "
              f"WHEN {vtype(path)} <> 'STRING' THEN 'authorized_not_string' "
              f"WHEN variant_get(v, '{path}', 'string') <> 'false' THEN 'authorized_not_false' "
              f"WHEN owner_id <> object_id THEN 'owner_mismatch' END")
    return a.selectExpr("seq", "object_id AS athlete_id", "owner_id", f"{reason} AS reason") \
            .selectExpr("seq", "athlete_id", "owner_id", "reason IS NULL AS valid", "reason")


def classify_events(parsed: DataFrame) -> DataFrame:
    """action or reject_reason for every event, judged from its own body only.

    Returns the parsed columns plus action, reject_reason and the typed
    update fields (title, activity_type and their presence).
    """
    tpath, ypath, apath = "$.updates.title", "$.updates.type", "$.updates.authorized"
    bad_update = (f"(({present(tpath)} AND coalesce({vtype(tpath)}, '') <> 'STRING') OR "
                  f"({present(ypath)} AND coalesce({vtype(ypath)}, '') <> 'STRING'))")
    good_deauth = (f"({vtype(apath)} = 'STRING' AND variant_get(v, '{apath}', 'string') = 'false' "
                   f"AND owner_id = object_id)")
    kind = " ".join(f"WHEN object_type = '{o}' AND aspect_type = '{a}' THEN '{act}'"
                    for (o, a), act in ACTIONS.items())
    df = parsed.selectExpr("*", f"CASE WHEN ok THEN CASE {kind} END END AS _kind")
    reason = ("CASE WHEN NOT ok THEN 'malformed' WHEN _kind IS NULL THEN 'unsupported' "
              f"WHEN _kind = 'update_activity' AND {bad_update} THEN 'bad_update' "
              f"WHEN _kind = 'deauthorize_athlete' AND NOT coalesce({good_deauth}, false) THEN 'bad_deauth' END")
    df = df.selectExpr("*", f"{reason} AS reject_reason")
    return df.selectExpr(
        "*", "CASE WHEN reject_reason IS NULL THEN _kind END AS action",
        f"CASE WHEN {vtype(tpath)} = 'STRING' THEN variant_get(v, '{tpath}', 'string') END AS title",
        f"{present(tpath)} AS has_title",
        f"CASE WHEN {vtype(ypath)} = 'STRING' THEN variant_get(v, '{ypath}', 'string') END AS new_type",
        f"{present(ypath)} AS has_type").drop("_kind")


def event_outcome_counts(classified: DataFrame) -> DataFrame:
    """Events and distinct bodies per (action, reject_reason)."""
    return (classified.groupBy("action", "reject_reason")
                      .agg(F.count("*").alias("events"), F.countDistinct("body").alias("distinct_bodies")))
