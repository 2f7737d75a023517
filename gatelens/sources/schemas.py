"""Declared schemas of the audit exports and the inspection captures.

Every read uses one of these, never schema inference, so a drifted export
fails loudly at the scan instead of silently changing types downstream.
`NOT_NULL` lists the columns an export declares as always present; the
loader counts rows breaking that promise as rejects.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, B, TS = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


AUDIT_SCHEMAS: dict[str, T.StructType] = {
    "platforms": _schema(("id", L), ("name", S), ("category", S), ("internal", B)),
    "organizations": _schema(("id", S), ("name", S), ("created_by", S), ("date_created", TS)),
    "user_accounts": _schema(
        ("id", S), ("username", S), ("name", S), ("email", S), ("source", S),
        ("is_service_account", I), ("is_active", B), ("org_id", S),
        ("date_joined", TS), ("last_login", TS),
    ),
    "assets": _schema(
        ("id", S), ("name", S), ("address", S), ("platform_id", L), ("org_id", S),
        ("is_active", B), ("comment", S), ("date_created", TS),
    ),
    "login_log": _schema(
        ("id", S), ("username", S), ("type", S), ("ip", S), ("city", S),
        ("user_agent", S), ("mfa", I), ("reason", S), ("backend", S),
        ("status", I), ("datetime", TS),
    ),
    "session_log": _schema(
        ("id", S), ("user", S), ("asset", S), ("account", S), ("protocol", S),
        ("login_from", S), ("remote_addr", S), ("is_success", B), ("is_finished", I),
        ("has_replay", B), ("date_start", TS), ("date_end", TS), ("org_id", S),
    ),
    "command_log": _schema(
        ("id", S), ("user", S), ("asset", S), ("account", S), ("input", S),
        ("session", S), ("risk_level", I), ("org_id", S), ("timestamp", L),
    ),
    "ftp_log": _schema(
        ("id", S), ("user", S), ("remote_addr", S), ("asset", S), ("account", S),
        ("operate", S), ("filename", S), ("is_success", B), ("date_start", TS),
    ),
    "tickets": _schema(
        ("id", S), ("title", S), ("type", S), ("status", S), ("state", S),
        ("applicant", S), ("date_created", TS), ("date_updated", TS),
    ),
}

FLEET_SCHEMAS: dict[str, T.StructType] = {
    "inspections": _schema(
        ("run_id", S), ("deployment", S), ("inspected_at", TS),
        ("config_text", S), ("inventory_csv", S),
    ),
    "host_probes": _schema(
        ("run_id", S), ("host", S), ("probe", S), ("target", S), ("stdout", S), ("stderr", S),
    ),
    "snapshots": _schema(
        ("run_id", S), ("host", S), ("source", S), ("row_no", I), ("key", S), ("value", S),
    ),
    "deployment_organizations": _schema(("org_id", S), ("deployment", S)),
    "disk_captures": _schema(
        ("id", S), ("deployment", S), ("host", S), ("captured_at", TS), ("stdout", S), ("stderr", S),
    ),
}

# Columns each export promises to fill; a NULL there makes the row a reject.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "platforms": ("id", "name", "category", "internal"),
    "organizations": ("id", "name", "created_by", "date_created"),
    "user_accounts": (
        "id", "username", "name", "source", "is_service_account", "is_active",
        "org_id", "date_joined",
    ),
    "assets": ("id", "name", "address", "org_id", "is_active", "date_created"),
    "login_log": (
        "id", "type", "ip", "city", "user_agent", "mfa", "reason", "backend", "datetime",
    ),
    "session_log": (
        "id", "user", "asset", "account", "protocol", "login_from", "remote_addr",
        "is_success", "is_finished", "has_replay", "date_start", "org_id",
    ),
    "command_log": (
        "id", "user", "asset", "account", "input", "session", "risk_level", "org_id", "timestamp",
    ),
    "ftp_log": (
        "id", "user", "remote_addr", "asset", "account", "operate", "filename",
        "is_success", "date_start",
    ),
    "tickets": (
        "id", "title", "type", "status", "state", "applicant", "date_created", "date_updated",
    ),
}

# Event logs may hold repeated copies of a row; these are deduplicated by id.
EVENT_LOGS = ("login_log", "session_log", "command_log", "ftp_log")

# Column that orders each export in time; used to cluster written files so
# time filters skip row groups.
TIME_COLUMN: dict[str, str] = {
    "organizations": "date_created",
    "user_accounts": "date_joined",
    "assets": "date_created",
    "login_log": "datetime",
    "session_log": "date_start",
    "command_log": "timestamp",
    "ftp_log": "date_start",
    "tickets": "date_created",
}
