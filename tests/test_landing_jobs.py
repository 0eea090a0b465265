"""Tests for ingesting landing files. All files built here, including the malformed ones, are synthetic."""

import csv
import datetime
import io
import re
import sys
import zipfile

import pyarrow as pa
from fieldbench.sources.files import read_landing_files
from tests.support import append_to_tables, collect_tuples

_SHEET_NAMESPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def drop(data_dir, files: dict[str, bytes]) -> str:
    return append_to_tables(
        data_dir,
        landing_files=[
            {"file_path": path, "file_bytes": content}
            for path, content in files.items()
        ],
    )


def parse_csv_records(content: bytes) -> list[list[str]]:
    return [
        record
        for record in csv.reader(content.decode("utf-8-sig").splitlines())
        if record
    ]


def build_workbook(rows: str, shared: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml."""
    sheets = '<sheets><sheet r:id="b"/><sheet r:id="a"/></sheets>'
    relationships = '<Link Id="a" Target="worksheets/sheet1.xml"/><Link Id="b" Target="/xl/worksheets/sheet2.xml"/>'
    parts = {
        "xl/workbook.xml": f'<workbook {_SHEET_NAMESPACE} xmlns:r="r">{sheets}</workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SHEET_NAMESPACE}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SHEET_NAMESPACE}><sheetData>{rows}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SHEET_NAMESPACE}>{shared}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def parse_workbook_records(content: bytes) -> list[dict]:
    """Parse a sample workbook into rows keyed by column letter, using regexes instead of an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    relationship_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        f'Id="{relationship_id}"[^>]*Target="(?:/xl/)?(.*?)"',
        parts["xl/_rels/workbook.xml.rels"],
    )[1]
    shared_strings = re.findall("<t>(.*?)</t>", parts.get("xl/sharedStrings.xml", ""))
    cell_pattern = r'<c r="([A-Z]+)\d+"([^>/]*)>(?:<is>)?<[vt]>(.*?)</'
    return [
        {
            letter: shared_strings[int(text)] if 't="s"' in attrs else text
            for letter, attrs, text in re.findall(cell_pattern, row)
        }
        for row in re.findall("<row.*?</row>", parts[f"xl/{sheet_path}"])
    ]


def test_landing_directory_is_read_in_landing_table_format(spark, tmp_path):
    (tmp_path / "in box" / "houses").mkdir(parents=True)
    (tmp_path / "in box" / "houses" / "a b.csv").write_bytes(b"x")
    files_df = read_landing_files(spark, str(tmp_path / "in box"))
    assert collect_tuples(files_df.drop("arrived_at")) == [("houses/a b.csv", b"x")]


def build_long_sheet_xml(n_rows: int) -> str:
    header = "<row><c t='inlineStr'><is><t>date</t></is></c><c t='inlineStr'><is><t>spot_price</t></is></c></row>"
    return header + "".join(
        f"<row><c><v>{30_000 + n}</v></c><c><v>{n}</v></c></row>" for n in range(n_rows)
    )
