"""The .xlsx reader on small workbooks written by the test."""

import os
import tempfile
import zipfile

from tidewater.operators import workbooks as WB
from tidewater.sources.workbooks import read_workbooks, readable_cells, rejected_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_xlsx(path):
    """A made-up two-sheet workbook: shared strings, an inline string, a number and a date serial."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   '<sheet name="Master Data" sheetId="1" r:id="rId1"/>'
                   '<sheet name="station info" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}"><si><t>Station</t></si><si><t>KB1</t></si></sst>')
        z.writestr("xl/styles.xml", f'<styleSheet xmlns="{MAIN}"><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
                                    '</cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>Date</t></is></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="B2"><v>4.25</v></c>'
                   '<c r="C2" s="1"><v>45356</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                                               '<row r="1"><c r="AA1"><v>7</v></c></row></sheetData></worksheet>')


def test_reads_cells_of_nested_workbooks(spark):
    root = tempfile.mkdtemp(prefix="books-")
    os.makedirs(os.path.join(root, "data", "archive"))
    write_xlsx(os.path.join(root, "data", "archive", "Survey_1.xlsx"))
    with open(os.path.join(root, "data", "broken.xlsx"), "wb") as f:
        f.write(b"not a zip file")  # deliberately unreadable, made up for the test
    cells = read_workbooks(spark, root)
    good = sorted((r.source_file, r.sheet, r.row_no, r.col_no, r.value)
                  for r in cells.filter("error is null").collect())
    assert good == [("data/archive/Survey_1.xlsx", "Master Data", 1, 1, "Station"),
                    ("data/archive/Survey_1.xlsx", "Master Data", 1, 3, "Date"),
                    ("data/archive/Survey_1.xlsx", "Master Data", 2, 1, "KB1"),
                    ("data/archive/Survey_1.xlsx", "Master Data", 2, 2, "4.25"),
                    ("data/archive/Survey_1.xlsx", "Master Data", 2, 3, "2024-03-05 00:00:00"),
                    ("data/archive/Survey_1.xlsx", "station info", 1, 27, "7")]
    bad = cells.filter("error is not null").collect()
    assert [r.source_file for r in bad] == ["data/broken.xlsx"]


def test_read_cells_feed_the_sheet_jobs(spark):
    root = tempfile.mkdtemp(prefix="books-")
    os.makedirs(os.path.join(root, "data"))
    write_xlsx(os.path.join(root, "data", "Survey_2.xlsx"))
    with open(os.path.join(root, "data", "junk.xlsx"), "wb") as f:
        f.write(b"PK not really")  # deliberately unreadable, made up for the test
    cells = read_workbooks(spark, root)
    sheets = WB.classify_sheets(readable_cells(cells)).collect()
    assert sorted((r.sheet, r.is_data, r.is_station, r.n_cells) for r in sheets) == [
        ("Master Data", True, False, 5), ("station info", False, True, 1)]
    assert [r.source_file for r in rejected_workbooks(cells).collect()] == ["data/junk.xlsx"]
