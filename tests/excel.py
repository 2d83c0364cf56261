"""Builders for minimal Excel workbooks used in tests."""

from io import BytesIO
from zipfile import ZipFile

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

# Styles 1 and 2 are date formats; style 3 is a number format whose quoted "mm" only resembles a date code.
STYLES = """<numFmts><numFmt numFmtId="164" formatCode="d\\-mmm"/>
    <numFmt numFmtId="165" formatCode='0.0" mm"'/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""
SHARED_STRINGS = "<si><t>Part #</t></si><si><r><t>0</t></r><r><t>07</t></r><rPh><t>hint</t></rPh></si>"


def build_rows_xml(*rows: list[str]) -> str:
    cells = (
        "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in row)
        for row in rows
    )
    return "".join(f"<row>{row}</row>" for row in cells)


def build_workbook(
    sheets: dict[str, str], hidden: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX file from a mapping of sheet names to row XML."""
    state_attrs = {name: ' state="hidden"' * (name == hidden) for name in sheets}
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{name}"{state}/>'
        for name, state in state_attrs.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="{name}" Target="{"/xl/" * (name == hidden)}{name}.xml"/>'
        for name in sheets
    )
    members = {
        "xl/workbook.xml": f'<workbook {MAIN_XMLNS} {RELATIONSHIPS_XMLNS}><workbookPr date1904="{from_1904:d}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{SHARED_STRINGS}</sst>",
        "xl/styles.xml": f"<styleSheet {MAIN_XMLNS}>{STYLES}</styleSheet>",
    }
    for name, rows_xml in sheets.items():
        members[f"xl/{name}.xml"] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
