"""The workbook source reads shared, inline and rich strings, numbers, booleans and gaps."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import types as T

from prepwright.sources.workbooks import read_workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _book(path: str, sheet_rows: str, strings: list[str]) -> None:
    """A minimal workbook written by hand, with a shared-string table."""
    sst = "".join(s for s in strings)
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types '
                    'xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {_NS} '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    '<sheets><sheet name="Data" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships '
                    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {_NS}>{sst}</sst>')
        zf.writestr("xl/worksheets/data.xml", f'<?xml version="1.0"?><worksheet {_NS}><sheetData>'
                    f'{sheet_rows}</sheetData></worksheet>')


SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("flag", T.BooleanType()),
    T.StructField("absent", T.StringType()),
])


def test_read_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    strings = ["<si><t>id</t></si>", "<si><t>name</t></si>", "<si><t>score</t></si>", "<si><t>flag</t></si>",
               '<si><t xml:space="preserve"> Lise </t></si>',
               "<si><r><t>Üni</t></r><r><rPr><b/></rPr><t>versite</t></r><rPh><t>x</t></rPh></si>",
               "<si><t>tab_x0009_here</t></si>"]
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
            '<c r="C1" t="s"><v>2</v></c><c r="D1" t="s"><v>3</v></c></row>'
            '<row r="2"><c r="A2"><v>1</v></c><c r="B2" t="s"><v>4</v></c><c r="C2"><v>2.5</v></c>'
            '<c r="D2" t="b"><v>1</v></c></row>'
            # row 3 skips column B (an empty cell) and has an error value in C
            '<row r="3"><c r="A3"><v>2</v></c><c r="C3" t="e"><v>#DIV/0!</v></c><c r="D3" t="b"><v>0</v></c></row>'
            '<row r="4"><c r="A4"><v>3</v></c><c r="B4" t="s"><v>5</v></c><c r="C4"><v>1E-3</v></c></row>'
            '<row r="5"><c r="A5"><v>4</v></c><c r="B5" t="inlineStr"><is><t>inline</t></is></c></row>'
            '<row r="6"><c r="A6"><v>5</v></c><c r="B6" t="s"><v>6</v></c></row>')
    _book(os.path.join(folder, "first book.xlsx"), rows, strings)
    _book(os.path.join(folder, "second.xlsx"), rows.split('<row r="3">')[0], strings)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a workbook")
    df = read_workbooks(spark, folder, SCHEMA, source_column="source")
    assert df.schema == SCHEMA
    got = sorted(df.collect(), key=lambda r: (r["source"], r["id"]))
    assert [tuple(r) for r in got] == [
        (1, "first book.xlsx", " Lise ", 2.5, True, None),
        (2, "first book.xlsx", None, None, False, None),
        (3, "first book.xlsx", "Üniversite", 0.001, None, None),
        (4, "first book.xlsx", "inline", None, None, None),
        (5, "first book.xlsx", "tab\there", None, None, None),
        (1, "second.xlsx", " Lise ", 2.5, True, None),
    ]
