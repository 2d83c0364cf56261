"""Shared search helpers. Each distinct query is evaluated once and its results are joined back to the request lines."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import InvalidOptionError
from toolcrib.model.schemas import ITEM_ID
from toolcrib.operators.joins import salted_join, skew_join

DEFAULT_LIMIT = 50
MAX_LIMIT = 500


def validate_limit(limit: int) -> int:
    """Return ``limit``, or raise ``InvalidOptionError`` if it is out of range."""
    if not 1 <= limit <= MAX_LIMIT:
        raise InvalidOptionError(
            f"limit must be between 1 and {MAX_LIMIT}, not {limit}"
        )
    return limit


def tiebreak_order() -> list[Column]:
    """Return the sort order for tied matches: valid items first, then the newest price book, then the lowest ID."""
    return [F.desc("is_valid_candidate"), F.desc("version_created_at"), F.asc(ITEM_ID)]


def filter_by_queries(
    df: DataFrame, join_key: Column, line_queries: DataFrame
) -> DataFrame:
    """Add ``join_key`` as the ``query`` column and keep the rows that match a query in ``line_queries``."""
    return skew_join(
        df.withColumn("query", join_key),
        line_queries.select("query").distinct(),
        "query",
        "left_semi",
    )


class SearchResults(NamedTuple):
    """Results of a batch search.

    ``asked`` has one row per ``line_id`` with its ``query``; ``ranked`` has the results of each ``query``.
    """

    asked: DataFrame
    ranked: DataFrame
    has_limit: bool = True

    def per_line(self, *columns: str) -> DataFrame:
        """Return one row per line and result, with ``line_id`` and the given columns or expressions of ``ranked``."""
        results = self.ranked.selectExpr("query", *columns)
        return salted_join(
            self.asked, results, "query", unbounded=not self.has_limit
        ).drop("query")
