"""Plain SQL statement of the audit export load report (DuckDB dialect over
views named like the exports): rows read, distinct ids kept among rows with
every declared column filled, rows dropped as copies, rows rejected."""

from gatelens.sources.schemas import AUDIT_SCHEMAS, NOT_NULL


def _one(table: str) -> str:
    bad = " OR ".join(f'"{c}" IS NULL' for c in NOT_NULL[table])
    return f"""
SELECT '{table}' AS "table", CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(DISTINCT CASE WHEN NOT ({bad}) THEN id END) AS BIGINT) AS rows_kept,
       CAST(count(*) - count(DISTINCT CASE WHEN NOT ({bad}) THEN id END)
            - count(*) FILTER (WHERE {bad}) AS BIGINT) AS duplicates_dropped,
       CAST(count(*) FILTER (WHERE {bad}) AS BIGINT) AS rows_rejected
FROM {table}"""


LOAD_AUDIT_EXPORTS_SQL = "\nUNION ALL".join(_one(t) for t in AUDIT_SCHEMAS)
