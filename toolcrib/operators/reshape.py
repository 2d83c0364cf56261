"""Helpers for unioning DataFrames and conforming them to table schemas."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from toolcrib.model.schemas import COLUMN_TYPES


def union_all(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right, allow_missing), dfs)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to match the table's declared schema, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *[
            f"CAST({name if name in existing_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in COLUMN_TYPES[table].items()
        ]
    )
