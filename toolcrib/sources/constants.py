"""Small tables defined in code: the catalog's seed data."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from toolcrib.model.fields import ATTRIBUTE_DEFINITIONS, RELATIONSHIP_TYPES


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the rows are embedded in the plan and need no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    )
    return spark.createDataFrame(table, struct)


def build_seed_tables(spark: SparkSession, created_at: Column) -> dict[str, DataFrame]:
    """Build the attribute definition and relationship type tables that seed every catalog."""
    attributes = create_local_dataframe(
        spark,
        [
            (definition_id, *definition)
            for definition_id, definition in enumerate(ATTRIBUTE_DEFINITIONS, 1)
        ],
        "attribute_definition_id bigint, attribute_name string, display_name string, unit_hint string",
    )
    relationship_types = create_local_dataframe(
        spark,
        [(*definition, True) for definition in RELATIONSHIP_TYPES],
        "relationship_type_code string, display_name string, description string, is_active boolean",
    )
    return {
        "attribute_definitions": attributes.withColumn(
            "created_at", created_at
        ).coalesce(1),
        "relationship_type_definitions": relationship_types.withColumn(
            "created_at", created_at
        ).coalesce(1),
    }
