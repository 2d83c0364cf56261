"""Queries that find violations of each type of integrity constraint."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from toolcrib.model.rules import (
    MAX_LENGTHS,
    Check,
    ForeignKey,
    Unique,
    get_required_columns,
)
from toolcrib.model.schemas import get_primary_key
from toolcrib.operators.reshape import union_all
from toolcrib.sources.scratch import materialize

TableReader = Callable[[str], DataFrame]

# A referenced key followed by its foreign key columns, each as a (table, column) pair.
KeyColumnGroup = list[tuple[str, str]]

# Size of the orphan id bitmap filter in 64-bit words: 256 KB, regardless of catalog size.
SIEVE_WORDS = 1 << 15


def _aggregate_per_column(
    df: DataFrame, table: str, agg_exprs: dict[str, str]
) -> DataFrame:
    """Return one row of aggregates per column, computed in a single table scan."""
    entries = [
        f"struct('{table}' AS table_name, '{name}' AS column_name, {sql})"
        for name, sql in agg_exprs.items()
    ]
    return df.selectExpr(f"array({', '.join(entries)}) AS entries").select(
        F.inline("entries")
    )


def count_nulls(read: TableReader, tables: Iterable[str]) -> DataFrame:
    """Count the nulls in each required column and report the lowest primary key of the violating rows."""

    def build_agg_sql(table: str, name: str) -> str:
        first_id = f"min(IF({name} IS NULL, {get_primary_key(table)}, NULL))"
        return f"count_if({name} IS NULL) AS violation_count, {first_id} AS first_id"

    return union_all(
        _aggregate_per_column(
            read(table),
            table,
            {name: build_agg_sql(table, name) for name in get_required_columns(table)},
        )
        for table in tables
    )


def count_length_violations(read: TableReader, tables: Iterable[str]) -> DataFrame:
    """Count the values that exceed each text column's length limit and report the maximum observed length."""

    def build_agg_sql(name: str, limit: int) -> str:
        length = f"length({name})"
        return f"{limit} AS max_allowed, count_if({length} > {limit}) AS violation_count, max({length}) AS longest"

    return union_all(
        _aggregate_per_column(
            read(table),
            table,
            {
                name: build_agg_sql(name, limit)
                for name, limit in MAX_LENGTHS[table].items()
            },
        )
        for table in tables
    )


def find_duplicate_groups(df: DataFrame, rule: Unique) -> DataFrame:
    """Return one row per group of duplicates that violates a unique constraint."""
    key = get_primary_key(rule.table)
    return (
        df.filter(rule.among)
        .groupBy(*rule.columns)
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count("*").alias("row_count"),
        )
        .filter("row_count > 1")
        .selectExpr(f"'{rule.name}' AS rule", "first_id", "last_id", "row_count")
    )


def _unpivot_key_values(
    read: TableReader, key_groups: Sequence[KeyColumnGroup]
) -> DataFrame:
    """Unpivot the columns in ``key_groups`` into one row per non-null ``value``, scanning each table once.

    ``family`` is the group's index and ``source`` is the column's index within the group, so source 0 is the
    referenced key and any other source is a foreign key.
    """
    structs_by_table = defaultdict(list)
    for group_index, columns in enumerate(key_groups):
        for column_index, (table, column) in enumerate(columns):
            structs_by_table[table].append(
                f"struct({group_index} AS family, {column_index} AS source, {column} AS value)"
            )
    df = union_all(
        read(table).selectExpr(f"array({', '.join(structs)}) AS entries")
        for table, structs in structs_by_table.items()
    )
    return df.select(F.inline("entries")).filter("value IS NOT NULL")


def _find_orphan_candidates(values: DataFrame) -> DataFrame:
    """Return all rows of every orphan id, and of the few valid ids that collide with one in the bitmap filter.

    Ids are compared exactly as bit masks, with one row per block of 64 consecutive ids. Unmatched ids are then hashed
    into a fixed-size bitmap. False positives increase as the bitmap fills, but there are no false negatives.
    """
    block = F.shiftright("value", 6)
    bit = F.expr("shiftleft(1L, CAST(value & 63 AS INT))")

    def get_word_index(block: Column) -> Column:
        return F.pmod(F.hash("family", block), F.lit(SIEVE_WORDS))

    unmatched = (
        values.groupBy("family", block.alias("block"))
        .agg(
            F.bit_or(bit).alias("seen"),
            F.bit_or(F.when(F.col("source") == 0, bit).otherwise(0)).alias("known"),
        )
        .filter("seen <> known")
        .select(
            get_word_index(F.col("block")).alias("word"), F.expr("seen ^ known AS bits")
        )
    )
    zero_words = values.sparkSession.range(SIEVE_WORDS, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        unmatched.unionByName(zero_words)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = materialize(
        words.selectExpr("sort_array(collect_list(struct(word, bits))).bits AS words"),
        "id-sieve",
    )
    return values.filter(
        F.get(bitmap.scalar(), get_word_index(block)).bitwiseAND(bit) != 0
    )


def _count_orphan_values(
    values: DataFrame, key_groups: Sequence[KeyColumnGroup]
) -> DataFrame:
    """Count rows by foreign key column and value, for the ``values`` missing from their group's referenced key."""
    references = ", ".join(
        f"struct('{table}' AS table_name, '{column}' AS column_name,"
        f" IF(family = {group_index}, count_if(source = {column_index}), 0) AS row_count)"
        for group_index, columns in enumerate(key_groups)
        for column_index, (table, column) in enumerate(columns[1:], 1)
    )
    return (
        values.groupBy("family", "value")
        .agg(
            F.expr("bool_or(source = 0) AS is_known"),
            F.expr(f"array({references}) AS uses"),
        )
        .filter("NOT is_known")
        .select("value", F.inline("uses"))
        .filter("row_count > 0")
        .selectExpr(
            "table_name",
            "column_name",
            "CAST(value AS STRING) AS missing_value",
            "row_count",
        )
    )


def find_foreign_key_violations(
    read: TableReader, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the values of each foreign key column that are missing from the referenced table, with row counts.

    Referenced keys and foreign keys are compared in one aggregation per data type. Partial aggregation reduces a hot
    key to one row per task, and without a join Spark cannot broadcast the keys, which are far larger in memory than
    on disk. Valid ids are prefiltered, since keeping counters for all of them would exhaust the heap.
    """
    columns_by_target = defaultdict(list)
    for key in foreign_keys:
        columns_by_target[key.target, key.target_column].append((key.table, key.column))
    groups_by_type = defaultdict(list)
    for (table, column), columns in columns_by_target.items():
        groups_by_type[read(table).schema[column].dataType].append(
            [(table, column), *columns]
        )

    violations = []
    for data_type, key_groups in groups_by_type.items():
        values = _unpivot_key_values(read, key_groups)
        violations.append(
            _count_orphan_values(
                (
                    _find_orphan_candidates(values)
                    if isinstance(data_type, IntegralType)
                    else values
                ),
                key_groups,
            )
        )
    return union_all(violations)


def get_failed_checks(checks: Iterable[Check]) -> Column:
    """Return an array column with the names of the check constraints that each row violates."""
    return F.array_compact(
        F.array(
            *[
                F.expr(f"IF(NOT ({check.condition}), '{check.name}', NULL)")
                for check in checks
            ]
        )
    )


def count_check_violations(
    df: DataFrame, key: str, checks: Iterable[Check]
) -> DataFrame:
    """Count violating rows by check constraint and ``key``."""
    violations = df.select(
        F.explode(get_failed_checks(checks)).alias("rule"), F.col(key).alias("row_id")
    )
    return violations.groupBy("rule", "row_id").agg(F.count("*").alias("row_count"))
