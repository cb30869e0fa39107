import io
import os
import zipfile

import pytest

from cardwatch.sources.delimited import read_delimited
from cardwatch.sources.xlsx import read_workbooks, sheet_rows


def test_delimited_binds_by_header_name(spark, tmp_path):
    root = tmp_path / "landing"
    (root / "sub").mkdir(parents=True)
    # Invented feed lines; the second file lists its columns in reverse.
    (root / "transactions_01032026.txt").write_text(
        "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n"
        "00000000001;2026-03-01 10:00:00;1 046,40;9990 0001 ;PAYMENT;SUCCESS;P0001\n"
        "00000000002;;;9990 0002;PAYMENT;;P0002\n", encoding="utf-8")
    (root / "sub" / "transactions_02032026.txt").write_text(
        "terminal;oper_result;oper_type;card_num;amount;transaction_date;transaction_id\n"
        "A0001;REJECT;WITHDRAW;9990 0003;5,00;2026-03-02 11:00:00;00000000003\n", encoding="utf-8")
    got = sorted(tuple(r) for r in read_delimited(spark, str(root), pattern="*.txt").collect())
    assert got == [
        ("00000000001", "2026-03-01 10:00:00", "1 046,40", "9990 0001 ", "PAYMENT", "SUCCESS", "P0001", "transactions_01032026.txt"),
        ("00000000002", None, None, "9990 0002", "PAYMENT", None, "P0002", "transactions_01032026.txt"),
        ("00000000003", "2026-03-02 11:00:00", "5,00", "9990 0003", "WITHDRAW", "REJECT", "A0001", "sub/transactions_02032026.txt"),
    ]


def test_delimited_binds_what_a_header_names(spark, tmp_path):
    # Invented lines: one column missing and an unknown one first, in a file with odd characters in its name.
    (tmp_path / "a+b 100%.txt").write_text("note;terminal;amount;transaction_id;card_num;oper_type\nx;P1;5,00;7;9990;PAYMENT\n", encoding="utf-8")
    row = read_delimited(spark, str(tmp_path), pattern="*.txt").collect()[0]
    assert (row.transaction_id, row.amount, row.terminal, row.oper_result, row.source_file) == ("7", "5,00", "P1", None, "a+b 100%.txt")
    (tmp_path / "no header.txt").write_text("1;2;3\n", encoding="utf-8")
    with pytest.raises(Exception, match="no header with known column names"):
        read_delimited(spark, str(tmp_path), pattern="*.txt").collect()


def test_delimited_reads_lines_of_any_width(spark, tmp_path):
    # Invented lines with sixty unknown columns before the known ones, and quoted fields.
    names = [f"n{i}" for i in range(60)] + ["transaction_id", "amount", "terminal", "card_num"]
    values = ["x"] * 59 + ['"a;b"', "7", '"5;""00"""', '""', "9990"]
    (tmp_path / "wide.txt").write_text(";".join(names) + "\n\n" + ";".join(values) + "\n", encoding="utf-8")
    row = read_delimited(spark, str(tmp_path), pattern="*.txt").collect()
    assert [(r.transaction_id, r.amount, r.terminal) for r in row] == [("7", '5;"00"', None)]


MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _workbook(sheet_xml: str, shared: list[str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="S" sheetId="1" r:id="rId9"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId9" Type="{REL}/worksheet" Target="worksheets/data.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/data.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet_xml}</sheetData></worksheet>')
    return buf.getvalue()


def test_xlsx_cells_and_dates(spark, tmp_path):
    # An invented blacklist sheet: shared and inline strings, a skipped cell,
    # a date serial and a rich-text run.
    sheet = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>passport</t></is></c></row>'
        '<row r="2"><c r="A2" s="1"><v>46082</v></c><c r="B2" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="B3" t="inlineStr"><is><r><t>0000 </t></r><r><t>123456</t></r></is></c></row>'
    )
    content = _workbook(sheet, ["date", "1234 567890 "])
    assert sheet_rows(content) == [["date", "passport"], ["46082", "1234 567890 "], [None, "0000 123456"]]
    folder = tmp_path / "wb" / "landing"
    folder.mkdir(parents=True)
    (folder / "passport_blacklist_01032026.xlsx").write_bytes(content)
    got = read_workbooks(spark, str(tmp_path / "wb"), (("date", "date"), ("passport", "string"))).collect()
    import datetime as dt

    assert sorted(((r["date"], r["passport"], r["source_file"]) for r in got), key=repr) == sorted([
        (dt.date(2026, 3, 1), "1234 567890 ", "landing/passport_blacklist_01032026.xlsx"),
        (None, "0000 123456", "landing/passport_blacklist_01032026.xlsx"),
    ], key=repr)
    assert os.path.exists(folder)
