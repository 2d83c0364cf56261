"""Pricebook version history: activation, diffs between versions and part listing periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toolcrib.model.schemas import ITEM_ID, VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.numbering import add_group_row_numbers
from toolcrib.sources.catalog import Catalog
from toolcrib.sources.scratch import materialize

FAMILY = "product_family"


def get_latest_version_per_family(versions: DataFrame) -> DataFrame:
    """Return each family's ``newest_version_id`` by creation time, breaking ties by highest ID."""
    return versions.groupBy(FAMILY).agg(
        F.max(F.struct("created_at", VERSION_ID))[VERSION_ID].alias("newest_version_id")
    )


def with_latest_activated(catalog: Catalog) -> DataFrame:
    """Activate only the latest eligible version of each family, keeping the previous flag in ``was_active``.

    A version is eligible if it has a successful ingestion run and at least one valid item. Families with no
    eligible version are left unchanged.
    """
    populated_ids = (
        catalog.items.filter("is_valid_candidate").select(VERSION_ID).distinct()
    )
    eligible = catalog.versions.filter(
        "array_contains(ingestion_runs.status, 'success')"
    ).join(populated_ids, VERSION_ID)
    flags = {
        "was_active": F.col("is_active"),
        "is_active": F.expr(f"coalesce({VERSION_ID} = newest_version_id, is_active)"),
    }
    action = "CASE WHEN is_active = was_active THEN 'unchanged' WHEN is_active THEN 'activated' ELSE 'deactivated' END"
    updated = skew_join(
        catalog.versions, get_latest_version_per_family(eligible), FAMILY, "left"
    ).withColumns(flags)
    return updated.withColumn("action", F.expr(action))


def build_version_sequence(catalog: Catalog) -> DataFrame:
    """Number the versions that have items within each family, and add their previous and next versions.

    Each version is exploded to its own and both adjacent editions, then aggregated. Unlike a lag/lead window,
    this avoids sorting a whole family in one task.
    """
    loaded = catalog.versions.join(
        catalog.items.select(VERSION_ID).distinct(), VERSION_ID
    )
    order = ["created_at", VERSION_ID]
    numbered = add_group_row_numbers(
        loaded.select(FAMILY, *order), FAMILY, F.to_date("created_at"), order, "edition"
    )
    version = F.struct(*order)
    exploded = numbered.select(
        FAMILY,
        version.alias("version"),
        "edition",
        F.explode(F.lit([-1, 0, 1])).alias("offset"),
    )
    neighbours = exploded.groupBy(FAMILY, F.expr("edition - offset AS edition")).agg(
        F.expr(f"max(IF(offset = 0, version.{VERSION_ID}, NULL)) AS {VERSION_ID}"),
        F.expr("max(IF(offset = 0, version.created_at, NULL)) AS created_at"),
        F.expr(
            f"max(IF(offset = -1, version.{VERSION_ID}, NULL)) AS previous_version_id"
        ),
        F.expr(f"max(IF(offset = 1, version.{VERSION_ID}, NULL)) AS next_version_id"),
        F.expr("max(IF(offset = 1, version.created_at, NULL)) AS next_created_at"),
    )
    return materialize(neighbours.dropna(subset=[VERSION_ID]), "editions")


def diff_versions(catalog: Catalog) -> DataFrame:
    """Return the parts added, removed or changed in each version relative to the previous one.

    Each description and attribute value stays in its own row and is compared against both the previous and the
    next version. This avoids collecting all of a part's values into a single row.
    """
    sequence = build_version_sequence(catalog)
    items = catalog.items.filter("is_valid_candidate")
    descriptions = items.selectExpr(
        VERSION_ID,
        "part_id",
        "CAST(NULL AS STRING) AS attribute_name",
        "description AS value",
    )
    attributes = skew_join(
        catalog.attributes, items.select(ITEM_ID, VERSION_ID, "part_id"), ITEM_ID
    )
    part_values = descriptions.union(
        attributes.select(
            VERSION_ID, "part_id", "attribute_name", "attribute_value_text"
        )
    )
    comparison_rows = skew_join(part_values, sequence, VERSION_ID).selectExpr(
        FAMILY,
        "part_id",
        "attribute_name",
        "value",
        f"""stack(2, previous_version_id, {VERSION_ID}, true,
                     {VERSION_ID}, next_version_id, false) AS (earlier, later, is_new)""",
    )
    group_keys = [FAMILY, "earlier", "later", "part_id"]
    return (
        comparison_rows.dropna(subset=["earlier", "later"])
        .groupBy(*group_keys, "attribute_name", "value")
        .agg(
            F.expr("bool_or(is_new) AS in_later"),
            F.expr("bool_or(NOT is_new) AS in_earlier"),
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("bool_or(in_later) AS in_later"),
            F.expr("bool_or(in_earlier) AS in_earlier"),
            F.expr(
                "bool_or(in_later <> in_earlier AND attribute_name IS NULL) AS descriptions_differ"
            ),
            F.expr(
                "bool_or(in_later <> in_earlier AND attribute_name IS NOT NULL) AS attributes_differ"
            ),
        )
        .filter("descriptions_differ OR attributes_differ")
        .selectExpr(
            f"later AS {VERSION_ID}",
            "part_id",
            "earlier AS previous_version_id",
            FAMILY,
            "CASE WHEN NOT in_earlier THEN 'added' WHEN NOT in_later THEN 'removed' ELSE 'changed' END AS change",
            "in_earlier AND in_later AND descriptions_differ AS description_changed",
            "in_earlier AND in_later AND attributes_differ AS attributes_changed",
        )
    )


def compute_listing_periods(catalog: Catalog) -> DataFrame:
    """Return one row per part and run of consecutive versions that list it within a family (gaps and islands).

    Each listing emits a start event at its edition and an end event at the next. Events inside a run cancel out,
    so only the run boundaries need to be sorted.
    """
    listings = (
        catalog.items.filter("is_valid_candidate")
        .select(VERSION_ID, "part_id")
        .distinct()
    )
    boundary_events = skew_join(
        listings, build_version_sequence(catalog), VERSION_ID
    ).selectExpr(
        FAMILY,
        "part_id",
        VERSION_ID,
        "stack(2, true, edition, created_at, false, edition + 1, next_created_at) AS (opens, boundary, at)",
    )
    boundary_window = Window.partitionBy(FAMILY, "part_id").orderBy("boundary")
    return (
        boundary_events.groupBy(FAMILY, "part_id", "boundary")
        .agg(
            F.expr("count(*) AS marks"),
            F.expr(f"min(struct(opens, boundary, {VERSION_ID}, at)) AS start"),
        )
        .filter("marks = 1")
        .withColumn("stop", F.lead("start").over(boundary_window))
        .filter("start.opens")
        .selectExpr(
            "part_id",
            f"start.{VERSION_ID} AS first_version_id",
            FAMILY,
            f"stop.{VERSION_ID} AS last_version_id",
            "stop.boundary - start.boundary AS version_count",
            "start.at AS valid_from",
            "stop.at AS valid_to",
        )
    )
