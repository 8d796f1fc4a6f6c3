"""Helpers for building minimal synthetic XLSX workbooks in tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence


def build_workbook(
    sheets: Mapping[str, str],
    shared_strings: Sequence[str] = (),
    target_prefix: str = "",
) -> bytes:
    """Build an XLSX archive from each named sheet's row XML and the given shared-string XML."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        sheets_xml = rels_xml = ""
        for i, (name, rows_xml) in enumerate(sheets.items()):
            part_name = f"worksheets/sheet{len(sheets) - i}.xml"
            sheets_xml += f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i}"/>'
            rels_xml += (
                f'<Relationship Id="rId{i}" Target="{target_prefix}{part_name}"/>'
            )
            archive.writestr(
                f"xl/{part_name}",
                f'<worksheet xmlns="urn:a"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns:r="urn:b"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="urn:c">{rels_xml}</Relationships>',
        )
        if shared_strings:
            strings_xml = "".join(f"<si>{entry}</si>" for entry in shared_strings)
            archive.writestr(
                "xl/sharedStrings.xml", f'<sst xmlns="urn:a">{strings_xml}</sst>'
            )
    return buffer.getvalue()


def build_inline_rows_xml(*rows: Sequence[str]) -> str:
    """Build row XML containing inline string cells without cell references."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(map(cell_template.format, row))}</row>" for row in rows
    )
