"""Copy a workbook, replacing one sheet and preserving everything else. Runs on executors."""

from __future__ import annotations

import io
import posixpath
import shutil
import uuid
import zipfile
from collections.abc import Iterable
from itertools import chain
from typing import BinaryIO
from xml.dom import minidom

from daybook.sinks import xlsx
from daybook.sources.formats import read_relationships, links_part
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

_CONTENT_TYPES_PART = "[Content_Types].xml"


def copy_with_sheet(
    workbook_bytes: bytes, target: BinaryIO, sheet_name: str, rows: Iterable[bytes]
) -> None:
    """Copy the workbook with ``rows`` as the named sheet, replaced in place or appended if new.

    The other sheets keep their formats and formulas. The calculation chain is dropped because
    it also references the old sheet's formulas; spreadsheet applications rebuild it.
    """
    source = zipfile.ZipFile(io.BytesIO(workbook_bytes))
    workbook_part = read_relationships(source, "")["officeDocument"]
    parts = read_relationships(source, workbook_part)
    default_types = xlsx.content_types([("sheet.main", workbook_part)])
    types_xml = (
        source.read(_CONTENT_TYPES_PART)
        if _CONTENT_TYPES_PART in source.namelist()
        else default_types
    )
    documents = {
        path: minidom.parseString(source.read(path))
        for path in (workbook_part, links_part(workbook_part))
    }
    documents[_CONTENT_TYPES_PART] = minidom.parseString(types_xml)
    workbook, rels, types = (
        document.documentElement for document in documents.values()
    )

    rel_id = f"sheet{uuid.uuid4().hex}"
    sheet_part = posixpath.join(
        posixpath.dirname(workbook_part), "worksheets", f"{rel_id}.xml"
    )
    old_rel_id, rel_namespace = _set_sheet_relationship(workbook, sheet_name, rel_id)
    dropped_parts = {parts[key] for key in (old_rel_id, "calcChain") if key in parts}
    for parent, key, resolve_part in (
        (rels, "Id", parts.get),
        (types, "PartName", lambda name: name[1:]),
    ):
        for element in parent.getElementsByTagName("*"):
            if resolve_part(element.getAttribute(key)) in dropped_parts:
                parent.removeChild(element)
    _append_element(
        rels,
        "Relationship",
        Id=rel_id,
        Type=f"{rel_namespace}/worksheet",
        Target=f"/{sheet_part}",
    )
    _append_element(
        types,
        "Override",
        PartName=f"/{sheet_part}",
        ContentType=xlsx.content_type("worksheet"),
    )

    excluded_parts = {*documents, *dropped_parts, *map(links_part, dropped_parts)}
    opening_tags = f'<worksheet xmlns="{workbook.namespaceURI}"><sheetData>'.encode()
    with xlsx.new_archive(target) as archive:
        for path, document in documents.items():
            archive.writestr(path, document.toxml("utf-8"))
        for path in sorted(set(source.namelist()) - excluded_parts):
            needs_zip64 = source.getinfo(path).file_size > zipfile.ZIP64_LIMIT
            with source.open(path) as src, archive.open(
                path, "w", force_zip64=needs_zip64
            ) as dst:
                shutil.copyfileobj(src, dst)
        xlsx.write_part(
            archive,
            sheet_part,
            chain([opening_tags], rows, [b"</sheetData></worksheet>"]),
        )


def _set_sheet_relationship(
    workbook: minidom.Element, sheet_name: str, rel_id: str
) -> tuple[str | None, str]:
    """Point a sheet at ``rel_id``, adding it if missing. Return the old ID and its namespace."""
    sheets = workbook.getElementsByTagNameNS(workbook.namespaceURI, "sheet")
    existing = next(
        (node for node in sheets if node.getAttribute("name") == sheet_name), None
    )
    sheet = existing or sheets[0].parentNode.appendChild(sheets[0].cloneNode(False))
    if not existing:
        max_id = max(int(node.getAttribute("sheetId") or 0) for node in sheets)
        for key, value in {
            "name": sheet_name,
            "sheetId": str(max_id + 1),
            "state": "visible",
        }.items():
            sheet.setAttribute(key, value)
    rel_attr = next(
        attr for attr in sheet.attributes.values() if attr.localName == "id"
    )
    old_rel_id, rel_attr.value = rel_attr.value, rel_id
    return old_rel_id if existing else None, rel_attr.namespaceURI


def _append_element(parent: minidom.Element, tag: str, **attributes: str) -> None:
    qualified_name = f"{parent.prefix}:{tag}" if parent.prefix else tag
    child = parent.appendChild(parent.ownerDocument.createElement(qualified_name))
    for key, value in attributes.items():
        child.setAttribute(key, value)
