"""DuckDB reference queries for the jobs in `flat_loads`. Load timestamps are excluded."""

from isobarn.plans.common_sql import NEW_DOCUMENTS, flatten_documents

_PENDING_DOCUMENTS = f"(FROM {NEW_DOCUMENTS} UNION ALL FROM landing_parked)"

LOAD_FLAT_TABLE = (
    f"SELECT * EXCLUDE (created_ts) FROM {flatten_documents(_PENDING_DOCUMENTS)}"
)

FLATTEN_BY_DAY = f"SELECT * EXCLUDE (created_ts) FROM {flatten_documents(NEW_DOCUMENTS, by_day=True)}"
