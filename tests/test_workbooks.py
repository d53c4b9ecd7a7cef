"""Workbook parsing: the sheet rule, cell references, shared strings, gaps and trailing blanks."""

from __future__ import annotations

import io
import zipfile

from slumpline.sources import workbooks as WB


def test_sheet_rule():
    assert WB.choose_sheet(["Notes", "MIX designs", "Data"]) == 1
    assert WB.choose_sheet(["Cover", "Raw Materials"]) == 1
    assert WB.choose_sheet(["Cover", "Second", "Third"]) == 1
    assert WB.choose_sheet(["Only"]) == 0
    assert WB.choose_sheet([]) is None


def test_column_references():
    assert [WB._column_index(r) for r in ("A1", "Z9", "AA10", "AZ2", "BA3")] == [0, 25, 26, 51, 52]


def _book() -> bytes:
    # Made-up workbook for the test: shared strings, a number, a gap and a trailing blank cell.
    buf = io.BytesIO()
    m, r = WB.MAIN_NS, WB.REL_NS
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{m}" xmlns:r="{r}"><sheets>'
                   '<sheet name="Cover" sheetId="1" r:id="rId1"/><sheet name="Material data" sheetId="2" r:id="rId2"/>'
                   "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{WB.PKG_REL_NS}">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{m}"><si><t>Id</t></si><si><t>Name</t></si>'
                   '<si><r><t>Sand </t></r><r><t>fine</t></r></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{m}"><sheetData><row r="1"><c r="A1" t="inlineStr">'
                   "<is><t>cover</t></is></c></row></sheetData></worksheet>")
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{m}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="3"><c r="A3"><v>1042</v></c><c r="C3" t="s"><v>2</v></c><c r="D3" t="inlineStr"><is><t></t></is></c></row>'
                   "</sheetData></worksheet>")
    return buf.getvalue()


def test_chosen_sheet_rows():
    name, rows = WB.workbook_rows(_book())
    assert name == "Material data"
    assert list(rows) == [(0, ["Id", "Name"]), (2, ["1042", "", "Sand fine"])]
