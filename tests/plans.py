"""Helpers for inspecting Spark physical plans in tests that check data movement."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_operator_input_columns(operator: str, *plans: str) -> list[set[str]]:
    """Return the input column names for each occurrence of a plan operator, such as ``Exchange``."""
    column_lists = re.findall(
        rf"^\(\d+\) {operator}\b.*\nInput \[\d+\]: (.*)", "\n".join(plans), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in column_lists]


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Return the row count of each shuffle stage. The DataFrame must already have been collected."""
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(df)
        )
    ]
