"""Default run timestamps. Jobs only receive time as an argument, so runs are reproducible."""

from datetime import UTC, datetime

from kinfold.functions.sql import literal

YEAR_END = datetime(2025, 1, 1)
LAST_QUARTER = datetime(2024, 10, 1)
LAST_MONTH = datetime(2024, 12, 1)
QUARTERLY_RUNS = (datetime(2024, 4, 1), datetime(2024, 7, 1), LAST_QUARTER, YEAR_END)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def loaded_before(cutoff_ts: datetime) -> str:
    """Return a SQL predicate that selects rows ingested before ``cutoff_ts``."""
    return f"ingestion_ts < {literal(cutoff_ts)}"
