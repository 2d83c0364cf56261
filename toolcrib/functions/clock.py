"""Audit timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> Column:
    """Return the current UTC timestamp as a literal, so it is constant across rows, tables and task retries."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
