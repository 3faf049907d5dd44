"""File routing and extraction on small files built by the tests."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
import zlib
from tagweave.sources import files as fs

DOCX_XML = (b'<?xml version="1.0"?><w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
            b'<w:body><w:p><w:r><w:t>\xe5\x85\xb3\xe4\xba\x8e</w:t></w:r><w:r><w:t>A &amp; B</w:t></w:r></w:p>'
            b'<w:p><w:r><w:t>second</w:t></w:r></w:p></w:body></w:document>')
SLIDE_XML = (b'<p:sld xmlns:p="http://schemas.openxmlformats.org/presentationml/2006/main" '
             b'xmlns:a="http://schemas.openxmlformats.org/drawingml/2006/main"><a:p><a:r><a:t>slide {n}</a:t></a:r></a:p></p:sld>')
SHARED_XML = (b'<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              b'<si><t>first</t></si><si><r><t>sec</t></r><r><t>ond</t></r></si><si><t>unused</t></si></sst>')
SHEET_XML = (b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             b'<row><c t="s"><v>1</v></c><c><v>42</v></c></row><row><c t="s"><v>0</v></c></row></sheetData></worksheet>')


def _zip(parts: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in parts.items():
            z.writestr(name, data)
    return buf.getvalue()


def _pdf(text: str, truncate: bool = False) -> bytes:
    body = zlib.compress(text.encode("utf-8"))
    if truncate:
        body = body[: len(body) // 2]
    return b"%PDF-1.4\n1 0 obj\n<< /Filter /FlateDecode >>\nstream\n" + body + b"\nendstream\nendobj\n"


FILES = {
    "file:/in/gbk.txt": bytes([0xCB, 0xB0, 0xCE, 0xF1]),
    "file:/in/utf8.txt": bytes([0xE7, 0xA8, 0x8E, 0xE5, 0x8A, 0xA1]),
    "file:/in/bad.txt": bytes([0xFF, 0xFF]),
    "file:/in/upper.TXT": b"x",
    "file:/in/bom.txt": "﻿正文".encode("utf-8"),
    "file:/in/empty.txt": b"",
    "file:/in/a.docx": _zip({"word/document.xml": DOCX_XML}),
    "file:/in/a.pptx": _zip({"ppt/slides/slide2.xml": SLIDE_XML.replace(b"{n}", b"2"),
                             "ppt/slides/slide10.xml": SLIDE_XML.replace(b"{n}", b"10"),
                             "ppt/slides/slide1.xml": SLIDE_XML.replace(b"{n}", b"1")}),
    "file:/in/a.xlsx": _zip({"xl/sharedStrings.xml": SHARED_XML, "xl/worksheets/sheet1.xml": SHEET_XML}),
    "file:/in/bad.docx": b"not a zip archive",  # made up for the test: a corrupt Office file
    "file:/in/a.doc": b"\xd0\xcf\x11\xe0 legacy",
    "file:/in/a.pdf": _pdf("PDF 文本"),
    "file:/in/cut.pdf": _pdf("PDF 文本" * 50, truncate=True),
    "file:/in/a.png": b"\x89PNG",
    "file:/in/dir.v2/noext": b"text",
}


def _files(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(p, t, len(c), bytearray(c)) for p, c in FILES.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_routing(spark):
    got = {r.path.split("/")[-1]: (r.suffix, r.format) for r in fs.route_by_suffix(_files(spark)).collect()}
    assert got["upper.TXT"] == ("txt", "text")
    assert got["bad.docx"] == ("docx", "office")
    assert got["a.pdf"] == ("pdf", "pdf")
    assert got["a.png"] == ("png", "unsupported")
    assert got["noext"] == (None, "unsupported")


def test_decoding_orders(spark):
    got = {r.path.split("/")[-1]: (r.encoding, r.status, r.text) for r in fs.decode_text(_files(spark)).collect()}
    assert got["gbk.txt"] == ("gbk", "ok", "税务")
    assert got["utf8.txt"] == ("utf-8", "ok", "税务")
    assert got["bad.txt"][:3] == (None, "error", "")
    assert got["bom.txt"] == ("utf-8", "ok", "﻿正文")
    assert got["empty.txt"] == ("utf-8", "ok", "")
    errors = {r.path: r.error for r in fs.decode_text(_files(spark)).where("status = 'error'").collect()}
    assert all(errors.values())
    gbk_first = {r.path.split("/")[-1]: (r.encoding, r.text)
                 for r in fs.decode_text(_files(spark), ("gbk", "utf-8")).collect()}
    assert gbk_first["utf8.txt"] == ("gbk", "绋庡姟")


def test_scan_lists_readable_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for rel, data in {"a/x.txt": b"1", "a/b/y name.txt": b"22", "a/_hidden.txt": b"3", "a/empty.txt": b""}.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        os.utime(path, (1_600_000_000.7, 1_600_000_000.7))
    got = {r.path: (r.length, r.modification_time) for r in fs.scan_corpus(spark, root).collect()}
    assert set(got) == {"/a/x.txt", "/a/b/y%20name.txt"}
    assert got["/a/b/y%20name.txt"][0] == 2
    assert got["/a/x.txt"][1] == dt.datetime(2020, 9, 13, 12, 26, 40)
