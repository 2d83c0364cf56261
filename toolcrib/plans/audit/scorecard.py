"""Per-table scorecard with a violation count for each rule."""

from pyspark.sql import DataFrame

from toolcrib.model import rules
from toolcrib.model.schemas import find_schema_mismatches
from toolcrib.operators.reshape import union_all
from toolcrib.plans.audit import constraints
from toolcrib.sources.tables import Tables


def _get_row_rules(table: str) -> list[tuple[str, str, str]]:
    """Return the table's row-level rules as (kind, name, violation condition) tuples."""
    return [
        *[
            ("not_null", name, f"{name} IS NULL")
            for name in rules.get_required_columns(table)
        ],
        *[
            ("length", name, f"length({name}) > {limit}")
            for name, limit in rules.MAX_LENGTHS[table].items()
        ],
        *[
            ("check", check.name, f"NOT ({check.condition})")
            for check in rules.CHECKS
            if check.table == table
        ],
    ]


def _sum_violations(violations: DataFrame, kind: str, rule: str) -> DataFrame:
    return violations.selectExpr(
        f"'{kind}' AS kind",
        f"'{rule}' AS rule",
        "coalesce(sum(row_count), 0) AS violations",
    )


def table_scorecard(
    tables: Tables, read: constraints.TableReader, table: str
) -> list[tuple[str, str, str, int]]:
    """Return ``(table, kind, rule, violations)`` per rule; the collected result is bounded by the number of rules.

    If the table's files do not match the declared schema, the remaining rules are skipped.
    """
    schema_mismatches = (
        find_schema_mismatches(table, tables.read_as_stored(table).dtypes)
        if table in tables
        else []
    )
    results = [(table, "schema", "declared_columns", len(schema_mismatches))]
    if schema_mismatches:
        return results
    df = read(table)
    row_rules_sql = ", ".join(
        f"struct('{kind}' AS kind, '{name}' AS rule, count_if({violation_condition}) AS violations)"
        for kind, name, violation_condition in _get_row_rules(table)
    )
    totals = [
        df.selectExpr(f"array({row_rules_sql}) AS lines").selectExpr("inline(lines)")
    ]
    totals += [
        _sum_violations(
            constraints.find_duplicate_groups(df, rule), "unique", rule.name
        )
        for rule in (*rules.LOADED_UNIQUE_RULES, *rules.CURATED_UNIQUE_RULES)
        if rule.table == table
    ]
    totals += [
        _sum_violations(
            constraints.find_foreign_key_violations(read, [key]),
            "foreign_key",
            key.column,
        )
        for key in rules.FOREIGN_KEYS
        if key.table == table
    ]
    return results + [(table, *row) for row in union_all(totals).collect()]
