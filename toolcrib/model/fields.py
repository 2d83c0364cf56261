"""Price book field definitions: sheet headers, record columns, labels and seed rows."""

DATA_SHEET = "Data"

# Record field -> its header in a Data sheet, in record order.
SHEET_HEADERS = {
    "sheet_number": "Sheet #",
    "section_number": "Section #",
    "title": "Title",
    "description": "Description",
    "part_number": "Part #",
    "logan_part_number": "Logan Part #",
    "logan_description": "Logan Description",
    "complete_assembly_number": "Complete Assembly Number",
    "overshot_od": "Overshot OD",
    "size": "Size",
    "total_length": "Total Length",
    "diameter_largest_wicker": "Diameter of Largest Wicker",
    "diameter_smallest_wicker": "Diameter of Smallest Wicker",
    "catch_size": "Catch Size",
    "nominal_size_or_catch_size": "Nominal Size/Nominal Catch Size",
    "assembly_dressed_to_packoff": "Assembly dressed to packoff",
    "shoe_od": "Shoe OD",
    "hole_size": "Hole Size",
    "inside_diameter": "Inside Diameter",
}

# Fields required in a Data sheet, and optional fields that help detect its header row.
REQUIRED_FIELDS = (
    "sheet_number",
    "section_number",
    "title",
    "description",
    "part_number",
)
OPTIONAL_IMPORTANT_FIELDS = (
    "logan_part_number",
    "logan_description",
    "size",
    "complete_assembly_number",
    "overshot_od",
    "total_length",
    "catch_size",
    "nominal_size_or_catch_size",
    "shoe_od",
    "hole_size",
    "inside_diameter",
)

# Record field -> its label in the search text, in output order.
SEARCH_TEXT_LABELS = {
    "part_number": "Part Number",
    "description": "Description",
    "title": "Title",
    "section_number": "Section",
    "sheet_number": "Sheet",
    "logan_part_number": "Logan Part Number",
    "logan_description": "Logan Description",
    "complete_assembly_number": "Complete Assembly Number",
    "overshot_od": "Overshot OD",
    "size": "Size",
    "total_length": "Total Length",
    "diameter_largest_wicker": "Diameter of Largest Wicker",
    "diameter_smallest_wicker": "Diameter of Smallest Wicker",
    "catch_size": "Catch Size",
    "nominal_size_or_catch_size": "Nominal Size/Catch Size",
    "assembly_dressed_to_packoff": "Assembly Dressed to Packoff",
    "shoe_od": "Shoe OD",
    "hole_size": "Hole Size",
    "inside_diameter": "Inside Diameter",
}
SEARCH_TEXT_VERSION = "v1"

# Catalog attribute definitions (name, display name, unit hint); ids are assigned in this order, starting at 1.
ATTRIBUTE_DEFINITIONS = (
    ("overshot_od", "Overshot OD", "inch"),
    ("size", "Size", None),
    ("total_length", "Total Length", "inch"),
    ("diameter_largest_wicker", "Diameter of Largest Wicker", "inch"),
    ("diameter_smallest_wicker", "Diameter of Smallest Wicker", "inch"),
    ("catch_size", "Catch Size", "inch"),
    ("nominal_size_or_catch_size", "Nominal Size or Catch Size", "inch"),
    ("assembly_dressed_to_packoff", "Assembly Dressed to Packoff", None),
    ("shoe_od", "Shoe OD", "inch"),
    ("hole_size", "Hole Size", "inch"),
    ("inside_diameter", "Inside Diameter", "inch"),
)
ATTRIBUTES = tuple(name for name, _, _ in ATTRIBUTE_DEFINITIONS)

# Catalog relationship types (code, display name, description).
CONTAINS_COMPONENT = "assembly_contains_component"
RELATIONSHIP_TYPES = (
    (
        CONTAINS_COMPONENT,
        "Assembly Contains Component",
        "The parent is an assembly and the child one of its parts.",
    ),
    (
        "cross_reference",
        "Cross Reference",
        "The two numbers name the same article in different numbering schemes.",
    ),
    ("alternate_part", "Alternate Part", "The child can stand in for the parent."),
)

# The 27 text columns of an item record, in file order, and the two keys that a record table adds.
RECORD_KEYS = ("record_id", "pricebook_version_id")
RECORD_COLUMNS = (
    "pricebook_version",
    "source_workbook",
    "source_sheet",
    "source_row_number",
    "sheet_number",
    "section_number",
    "title",
    "description",
    "part_number",
    "part_number_normalized",
    "logan_part_number",
    "logan_description",
    "complete_assembly_number",
    *ATTRIBUTES,
    "is_valid_candidate",
    "invalid_reason",
    "search_text",
)

# Default values for blank section fields.
SECTION_DEFAULTS = {
    "section_number": "UNKNOWN",
    "sheet_number": "UNKNOWN",
    "title": "UNKNOWN SECTION TITLE",
    "source_sheet": DATA_SHEET,
}
