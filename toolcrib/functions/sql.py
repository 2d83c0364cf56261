"""DuckDB SQL text expressions and table views shared by each area's ``sql`` module.

These statements are simple reference implementations of the jobs. They are written for validation, not for scale,
and share only word lists and rule tables with the Spark code.
"""

from toolcrib.functions.numbers import ASSEMBLY_QUERY_WORDS

WHITE_SPACE = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PLACEHOLDERS = "('', 'N/A', 'NA', 'NONE', 'NULL', '-', '--', 'TBD', 'NIL')"


def format_string_literals(values) -> str:
    return ", ".join(f"'{value}'" for value in values)


def collapse_whitespace(text: str) -> str:
    return (
        f"trim(regexp_replace(coalesce({text}, ''), '[{WHITE_SPACE}]+', ' ', 'g'), ' ')"
    )


def clean(text: str) -> str:
    return f"regexp_replace({collapse_whitespace(text)}, '^(nan|none)$', '', 'i')"


def upper(text: str) -> str:
    """Uppercase text, special-casing letters where DuckDB's one-to-one mapping differs from full Unicode casing."""
    return f"upper(replace(replace({text}, 'ß', 'SS'), 'ﬁ', 'FI'))"


def lower(text: str) -> str:
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def number(text: str) -> str:
    return f"replace({upper(clean(text))}, ' ', '')"


def normalize_numbers(values: str) -> str:
    return f"list_transform(coalesce({values}, []), lambda entry: {number('entry')})"


def all_numbers_grounded() -> str:
    proposed = (
        f"list_filter({normalize_numbers('proposed_numbers')}, lambda n: n <> '')"
    )
    return f"list_has_all({normalize_numbers('retrieved_numbers')}, {proposed})"


def assembly_query(text: str) -> str:
    query = upper(clean(text))
    for phrase in ASSEMBLY_QUERY_WORDS:
        query = f"replace({query}, '{phrase}', '')"
    return rf"regexp_replace(regexp_replace({query}, '[^A-Z0-9]', '', 'g'), '^CA(.*[0-9].*)$', '\1')"


def split_words(text: str) -> str:
    tokens = f"""regexp_split_to_array({lower(f"coalesce({text}, '')")}, '[{WHITE_SPACE},;:|()"]')"""
    return f"list_filter({tokens}, lambda word: word <> '')"


def parse_dimension(text: str) -> str:
    """Build a subquery that parses a valid dimension into inches as the exact ratio ``top / bottom``."""
    digits = "([0-9]{1,9})"
    pattern = rf"""^(?:{digits}(?:\.{digits})?|(?:{digits}[ -])?{digits}/{digits})(?: ?("|in|mm))?$"""
    return f"""(
        SELECT CASE WHEN m.whole <> '' THEN (m.whole || m.decimals)::HUGEINT
                    ELSE ('0' || m.mixed)::HUGEINT * ('0' || m.below)::HUGEINT + ('0' || m.above)::HUGEINT END * 10
                        AS top,
               nullif(CASE WHEN m.whole <> '' THEN (10 ** length(m.decimals))::HUGEINT
                   ELSE ('0' || m.below)::HUGEINT END, 0)
                   * CASE WHEN m.unit = 'mm' THEN 254 ELSE 10 END AS bottom
        FROM (SELECT regexp_extract({lower(clean(text))}, '{pattern}',
                                    ['whole', 'decimals', 'mixed', 'above', 'below', 'unit']) AS m))"""


DISTINCT_LINES = "(SELECT DISTINCT ON (line_id) * FROM request_lines)"

ENRICHED_ITEMS = """(
    SELECT i.*, p.part_number, p.part_number_normalized,
           v.product_family, v.version_name, v.is_active, v.created_at AS version_created_at
    FROM pricebook_items i JOIN catalog_parts p USING (part_id)
    JOIN pricebook_versions v USING (pricebook_version_id))"""

CANDIDATES = f"(SELECT * FROM {ENRICHED_ITEMS} WHERE is_valid_candidate AND is_active)"
