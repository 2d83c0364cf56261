"""Unzipping Office Open XML workbooks into the XML of their rows, shared texts and styles, streamed inside a task.

This module imports nothing from the package, so that it can travel to the executors with the task.
"""

import posixpath
import zlib
from collections.abc import Iterator
from io import BytesIO
from itertools import batched
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

FRAGMENT_SCHEMA = (
    "file_id bigint, problem string, serial bigint, kind string, position bigint, xml string, "
    "sheet_name string, sheet_state string, from_1904 boolean"
)
FRAGMENTS_PER_BATCH = 5000
BYTES_PER_READ = 1 << 16

# What reading a damaged, encrypted or foreign file can raise.
_MALFORMED = (BadZipFile, ElementTree.ParseError, expat.ExpatError, zlib.error)
_UNREADABLE = (*_MALFORMED, EOFError, OSError, LookupError, RuntimeError, ValueError)

# The lists that cells refer to: the member that holds each, its tag, and the tag of its entries.
_LISTS = [
    ("xl/sharedStrings.xml", "sst", "si"),
    ("xl/styles.xml", "numFmts", "numFmt"),
    ("xl/styles.xml", "cellXfs", "xf"),
]

_FRAGMENT_TYPE = pa.struct(
    [("file_id", pa.int64()), ("problem", pa.string()), ("serial", pa.int64())]
    + [("kind", pa.string()), ("position", pa.int64()), ("xml", pa.string())]
    + [
        ("sheet_name", pa.string()),
        ("sheet_state", pa.string()),
        ("from_1904", pa.bool_()),
    ]
)


def _iter_xml_elements(
    member: IO[bytes], parent: str, tag: str
) -> Iterator[tuple[dict[str, str], str]]:
    """The attributes and the unchanged XML of each ``tag`` directly in a ``parent``. Raises if the XML is malformed."""
    parser = expat.ParserCreate(namespace_separator="}")
    path, found, held = [None], [], bytearray()
    encoding, passed, start, depth, attributes = "utf-8", 0, 0, 0, None

    def declared(_version: str, name: str | None, _standalone: int) -> None:
        nonlocal encoding
        encoding = name or encoding

    def cut() -> None:
        nonlocal depth
        xml, depth = bytes(held[start - passed : parser.CurrentByteIndex - passed]), 0
        found.append(
            (
                attributes,
                xml.decode(
                    {b"<\0": "utf-16-le", b"\0<": "utf-16-be"}.get(xml[:2], encoding)
                ),
            )
        )

    def opened(name: str, given: dict[str, str]) -> None:
        nonlocal start, depth, attributes
        if len(path) == depth:
            cut()
        if (
            not depth
            and (name := name.rpartition("}")[2]) == tag
            and path[-1] == parent
        ):
            start, depth, attributes = parser.CurrentByteIndex, len(path), given
        path.append(name)

    def closed(_name: str) -> None:
        if len(path) == depth:
            cut()
        path.pop()

    parser.XmlDeclHandler, parser.StartElementHandler, parser.EndElementHandler = (
        declared,
        opened,
        closed,
    )
    while chunk := member.read(BYTES_PER_READ):
        held += chunk
        parser.Parse(chunk)
        yield from found
        del found[:], held[: start - passed]
        passed = start
    parser.Parse(b"", True)
    yield from found


def _iter_fragments(content: bytes) -> Iterator[tuple]:
    archive = ZipFile(BytesIO(content))
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    links = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    members = {
        link.get("Id"): posixpath.join("/xl", link.attrib["Target"]).lstrip("/")
        for link in links
    }
    from_1904 = any(
        entry.get("date1904") in ("1", "true")
        for entry in book.iterfind("{*}workbookPr")
    )
    for member, parent, tag in _LISTS:
        if member in archive.namelist():
            for position, (_, xml) in enumerate(
                _iter_xml_elements(archive.open(member), parent, tag)
            ):
                yield tag, position, xml, None, None, None
    for sheet in book.iterfind("{*}sheets/*"):
        member = members[
            [value for name, value in sheet.items() if name.endswith("}id")][0]
        ]
        number = 0
        for attributes, xml in _iter_xml_elements(
            archive.open(member), "sheetData", "row"
        ):
            number = int(attributes.get("r", number + 1))
            yield "row", number - 1, xml, sheet.attrib["name"], sheet.get(
                "state", "visible"
            ), from_1904


def _unzip_workbook(file_id: int, content: bytes | None) -> Iterator[tuple]:
    try:
        for serial, fragment in enumerate(_iter_fragments(content or b"")):
            yield file_id, None, serial, *fragment
    except _UNREADABLE as error:
        yield file_id, f"{type(error).__name__}: {error}", *[None] * (
            len(_FRAGMENT_TYPE) - 2
        )


def unzip_workbooks(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn batches of ``file_id`` and ``content`` into fragments of ``xml``. A file that fails ends in a ``problem``.

    ``kind`` is a fragment's tag. ``serial`` numbers it in its file and ``position`` in its list or sheet, both from 0.
    """
    rows = (
        row
        for batch in files
        for file in batch.to_pylist()
        for row in _unzip_workbook(**file)
    )
    for chunk in batched(rows, FRAGMENTS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _FRAGMENT_TYPE))
