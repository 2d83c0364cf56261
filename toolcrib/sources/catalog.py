"""Read access to the loaded catalog."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from toolcrib.model.schemas import ITEM_ID, VERSION_ID
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import first_row_per_group


def deduplicate_search_index(search_index: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``item_search_index_id`` for each item."""
    return first_row_per_group(search_index, [ITEM_ID], ["item_search_index_id"])


class Catalog:
    """Accessors for the catalog tables and the joins shared across jobs.

    ``read`` loads a table by name and is called lazily, only for tables that are used.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self.read = read

    @cached_property
    def versions(self) -> DataFrame:
        return self.read("pricebook_versions")

    @cached_property
    def sections(self) -> DataFrame:
        return self.read("pricebook_sections")

    @cached_property
    def parts(self) -> DataFrame:
        return self.read("catalog_parts")

    @cached_property
    def items(self) -> DataFrame:
        return self.read("pricebook_items")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.read("item_attributes")

    @cached_property
    def search_index(self) -> DataFrame:
        return self.read("item_search_index")

    @cached_property
    def search_rows(self) -> DataFrame:
        return deduplicate_search_index(self.search_index)

    @cached_property
    def parts_by_number(self) -> DataFrame:
        """Parts deduplicated by normalized part number, keeping the oldest (lowest ``part_id``)."""
        return first_row_per_group(self.parts, ["part_number_normalized"], ["part_id"])

    @cached_property
    def candidates(self) -> DataFrame:
        """Valid items from active versions, which may be offered to customers."""
        return self.described_items()

    def described_items(
        self, include_invalid: bool = False, include_inactive: bool = False
    ) -> DataFrame:
        """Join items with their part numbers and their version's family, name, active flag and ``version_created_at``."""
        items = (
            self.items if include_invalid else self.items.filter("is_valid_candidate")
        )
        versions = (
            self.versions if include_inactive else self.versions.filter("is_active")
        )
        versions = versions.selectExpr(
            VERSION_ID,
            "product_family",
            "version_name",
            "is_active",
            "created_at AS version_created_at",
        )
        part_numbers = self.parts.select(
            "part_id", "part_number", "part_number_normalized"
        )
        return skew_join(
            skew_join(items, versions, VERSION_ID), part_numbers, "part_id"
        )

    def narrowed_to(self, items: DataFrame) -> "Catalog":
        """Return a catalog with sections and search rows filtered to a small set of items, to avoid shuffling the rest."""
        join_keys = {"pricebook_sections": "section_id", "item_search_index": ITEM_ID}

        def read_filtered(table: str) -> DataFrame:
            df = self.read(table)
            return (
                df.join(
                    items.select(join_keys[table]).distinct(),
                    join_keys[table],
                    "left_semi",
                )
                if table in join_keys
                else df
            )

        return Catalog(read_filtered)

    def with_section(self, items: DataFrame) -> DataFrame:
        """Add ``section_number``, ``sheet_number`` and ``section_title``, null where the section is missing."""
        sections = self.sections.selectExpr(
            "section_id", "section_number", "sheet_number", "title AS section_title"
        )
        return skew_join(items, sections, "section_id", "left")

    def with_preview(self, items: DataFrame, length: int = 500) -> DataFrame:
        """Add ``search_text_preview``, the search text truncated to ``length``, null where the item is not indexed."""
        previews = self.search_rows.selectExpr(
            ITEM_ID, f"left(search_text, {length}) AS search_text_preview"
        )
        return skew_join(items, previews, ITEM_ID, "left")
