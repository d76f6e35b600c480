"""Sheet rows, messages and workbooks: decoding and normalising against plain-Python references."""

import io
import json
import math
import re
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketlens.operators import sheet
from basketlens.session import fresh_folder
from basketlens.plans import ingest_jobs
from basketlens.schemas import TRANSACTION_FIELDS
from basketlens.sources import messages as msg
from basketlens.sources.topics import FolderTopic
from basketlens.sources.workbooks import read_workbooks

INT32 = (-(2**31), 2**31 - 1)


def reference_decode(value):
    """The eight fields of one message value, following the decoding rules."""
    try:
        obj = json.loads(value.decode("utf-8")) if value is not None else None
    except (ValueError, UnicodeDecodeError):
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 8
    out = []
    for name in TRANSACTION_FIELDS:
        v = obj.get(name)
        if name == "Quantity":
            ok = isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1]
            out.append(v if ok else None)
        elif name == "UnitPrice":
            out.append(float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
        elif v is None or isinstance(v, str):
            out.append(v)
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        elif isinstance(v, (int, float)):
            out.append(json.dumps(v))
        else:
            out.append(json.dumps(v, separators=(",", ":")))
    return tuple(out)


def _key(row):
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    table = pq.read_table(f"{folder}/retail_messages.parquet").to_pylist()
    expected = sorted(
        ((r["partition"], r["offset"]) + reference_decode(r["value"]) for r in table if r["topic"] == msg.TRANSACTIONS_TOPIC),
        key=lambda r: repr(_key(r)),
    )
    got = sorted((tuple(r) for r in ingest_jobs.decode_json(spark, folder).collect()), key=lambda r: repr(_key(r)))
    assert [_key(r) for r in got] == [_key(r) for r in expected]


def test_decode_bad_messages(spark):
    # Made-up message values covering malformed and mistyped input.
    values = [
        b'{"InvoiceNo":"1001","StockCode":"A1","Description":"mug","Quantity":5,"InvoiceDate":"2024-01-05 09:30:00",'
        b'"UnitPrice":10.5,"CustomerID":"42","Country":"France"}',
        b"junk", b"", None, b'{"Quantity": "3"}', b'{"Quantity": 2.5}', b'{"Quantity": 3000000000}',
        b'{"UnitPrice": "1.5"}', b'{"InvoiceNo": 7}', b'{"quantity": 4, "Extra": 1}',
    ]
    df = spark.createDataFrame([(v, "retail-transactions", 0, i) for i, v in enumerate(values)],
                               "value binary, topic string, partition int, offset long")
    got = {r["offset"]: r for r in msg.decode(msg.subscribe(df)).collect()}
    assert got[0]["Quantity"] == 5 and got[0]["UnitPrice"] == 10.5 and got[0]["Country"] == "France"
    for i in (1, 2, 3):
        assert all(got[i][c] is None for c in TRANSACTION_FIELDS)
    assert [got[i]["Quantity"] for i in (4, 5, 6, 9)] == [None] * 4
    assert got[7]["UnitPrice"] is None
    assert got[8]["InvoiceNo"] == "7"


def test_normalize_sheet_rows(spark):
    import datetime as dt

    # Made-up sheet rows.
    rows = [
        ("1001", "A1", "mug ", 2.9, dt.datetime(2024, 1, 5, 9, 30), 10.5, 13085.0, "France"),
        ("C1002", "A2", "Café", -2.9, dt.datetime(2024, 1, 6, 0, 0, 5), 1.25, 12.5, "Éire"),
        ("1003", "A3", None, 1.0, dt.datetime(2024, 1, 7), 1.0, 1.0, "UK"),
        ("1004", "A4", "x", float("nan"), dt.datetime(2024, 1, 7), 1.0, 1.0, "UK"),
    ]
    from basketlens.schemas import SHEET

    df = spark.createDataFrame(rows, SHEET)
    kept = sheet.drop_incomplete(df)
    assert kept.count() == 2
    out = [tuple(r) for r in sheet.normalize_transactions(kept).orderBy("InvoiceNo").collect()]
    assert out == [
        ("1001", "A1", "mug ", 2, "2024-01-05 09:30:00", 10.5, "13085", "France"),
        ("C1002", "A2", "Café", -2, "2024-01-06 00:00:05", 1.25, "12.5", "Éire"),
    ]
    prof = sheet.sheet_profile(df).collect()[0]
    assert (prof["rows"], prof["complete_rows"]) == (4, 2)


def test_encoded_messages_parse_back(spark, sf001):
    normalized = ingest_jobs.normalize_transactions(spark, sf001)
    encoded = [json.loads(bytes(r[0]).decode("utf-8")) for r in ingest_jobs.encode_json(spark, sf001).collect()]
    assert all(list(d) == TRANSACTION_FIELDS for d in encoded)
    assert all(isinstance(d["Quantity"], int) and isinstance(d["UnitPrice"], float) for d in encoded)
    expected = sorted((tuple(r) for r in normalized.collect()), key=repr)
    assert sorted((tuple(d[c] for c in TRANSACTION_FIELDS) for d in encoded), key=repr) == expected


def test_published_topic_holds_one_message_per_complete_row(spark, sf001):
    published = ingest_jobs.topic_publish(spark, sf001)
    assert published.count() == ingest_jobs.drop_incomplete(spark, sf001).count()
    assert {r[0] for r in published.select("topic").distinct().collect()} == {msg.TRANSACTIONS_TOPIC}


# ---------------------------------------------------------------- workbooks

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def make_workbook(header, rows, shared=False, first_sheet_target="worksheets/sheet2.xml"):
    """A made-up .xlsx: the first sheet holds header and rows; a second 'Summary' sheet follows."""
    strings = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, tuple):  # ("date", serial)
            return f'<c r="{ref}" s="1"><v>{v[1]}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        if shared:
            strings.append(v)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'

    body = []
    for r, values in enumerate([header] + rows, start=1):
        body.append(f'<row r="{r}">' + "".join(cell(f"{_col(i)}{r}", v) for i, v in enumerate(values)) + "</row>")
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    summary = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>Total</t></is></c></row></sheetData></worksheet>'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook {_NS} xmlns:r="{rel}"><sheets><sheet name="Data" sheetId="1" r:id="rId7"/>'
                                      f'<sheet name="Summary" sheetId="2" r:id="rId8"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f'<Relationship Id="rId8" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/>'
                   f'<Relationship Id="rId7" Type="{rel}/worksheet" Target="{first_sheet_target}"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {_NS}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>')
        if shared:
            z.writestr("xl/sharedStrings.xml", f'<sst {_NS}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", summary)
        z.writestr(f"xl/{first_sheet_target}", sheet)
    return buf.getvalue()


def test_workbooks_to_messages(spark, tmp_path, caplog):
    # Made-up uploads: 46023.5 is 2026-01-01 12:00:00.
    full = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "Customer ID", "Country"]
    a = make_workbook(full, [
        [410000001, "85123A", "RED MUG", 6, ("d", 46023.5), 2.55, 17850, "United Kingdom"],
        [410000001, 22423, "CAKE STAND", 2.9, ("d", 46023.5), 12.75, 17850, "United Kingdom"],
        [410000002, "X", None, 1, ("d", 46023.5), 1.0, 17850, "France"],  # missing description: dropped
    ], shared=True)
    b = make_workbook(["Country", "Customer ID", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "Notes"], [
        ["Norway", 12345, "C410000003", "SHIP", "POSTAGE", -1, ("d", 46024.25), "late"],
        ["Norway", 12345, "410000004", "SHIP", "POSTAGE", 1, ("d", 46024.25), None],  # empty note: dropped
    ])
    c = make_workbook(["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"], [
        ["410000005", "A", "B", 3, ("d", 46025), 4.5, 999, "Spain"],
    ])
    files = spark.createDataFrame([("a.xlsx", a), ("b.xlsx", b), ("c.xlsx", c)], "path string, content binary")
    topic = FolderTopic(str(tmp_path / "topic"))
    ingest_jobs.publish_workbooks(files, topic)
    assert sorted(r.args for r in caplog.records if "no column" in r.msg) == [("Customer ID", 1), ("UnitPrice", 2)]
    got = sorted(tuple(r) for r in msg.decode(topic.read(spark), keep=()).collect())
    assert got == sorted([
        ("410000001", "85123A", "RED MUG", 6, "2026-01-01 12:00:00", 2.55, "17850", "United Kingdom"),
        ("410000001", "22423", "CAKE STAND", 2, "2026-01-01 12:00:00", 12.75, "17850", "United Kingdom"),
        ("C410000003", "SHIP", "POSTAGE", -1, "2026-01-02 06:00:00", 0.0, "12345", "Norway"),
        ("410000005", "A", "B", 3, "2026-01-03 00:00:00", 4.5, "", "Spain"),
    ])
    rows = read_workbooks(files)
    assert rows.where("path = 'a.xlsx'").count() == 3


def test_workbook_with_repeated_headers_and_no_references(spark):
    # A made-up upload: two columns are called Notes, and neither rows nor cells say where they are.
    content = make_workbook(["InvoiceNo", "Notes", "Notes"], [["1", "late", "paid"], ["2", "late", None]])
    bare = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(bare, "w") as new:
        for name in old.namelist():
            new.writestr(name, re.sub(rb' r="[A-Z]*[0-9]+"', b"", old.read(name)))
    files = spark.createDataFrame([("a.xlsx", content), ("b.xlsx", bare.getvalue())], "path string, content binary")
    rows = sorted((r.path, r.row, r.header, {k: v.text for k, v in r.cells.items()}) for r in read_workbooks(files).collect())
    header = ["InvoiceNo", "Notes", "Notes.1"]
    assert rows == [
        (path, *row)
        for path in ("a.xlsx", "b.xlsx")
        for row in ((2, header, {"InvoiceNo": "1", "Notes": "late", "Notes.1": "paid"}), (3, header, {"InvoiceNo": "2", "Notes": "late"}))
    ]
    assert sheet.complete_workbook_rows(read_workbooks(files)).count() == 2


def test_workbook_files_table(spark, sf001):
    published = ingest_jobs.publish_workbook_rows(spark, sf001)
    assert published.count() > 0
    assert published.where(F.col("Quantity").isNull()).count() == 0


def test_kafka_options():
    opts = msg.kafka_options("broker:9092", "retail-transactions", max_offsets_per_trigger=1000)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "retail-transactions",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
    }


def test_dates_are_utc_text_in_any_session_zone(spark):
    import datetime as dt

    from basketlens.schemas import SHEET

    # Made-up sheet row.
    row = ("1", "A", "x", 1.0, dt.datetime(2026, 7, 1, 23, 30, tzinfo=dt.timezone.utc), 1.0, 7.0, "UK")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        out = sheet.normalize_transactions(spark.createDataFrame([row], SHEET)).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert out["InvoiceDate"] == "2026-07-01 23:30:00"


def test_workbook_folder_listing(spark):
    import os

    from basketlens.session import fresh_folder
    from basketlens.sources.workbooks import list_workbooks

    folder = fresh_folder(spark, "test-uploads")
    local = folder.removeprefix("file:")
    os.makedirs(f"{local}/2026/05")
    header = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "Customer ID", "Country"]
    # Made-up uploads in nested folders, plus a file that is not a workbook.
    for i in range(3):
        with open(f"{local}/2026/05/upload-{i}.xlsx", "wb") as f:
            f.write(make_workbook(header, [[f"41000000{i}", "A", "MUG", i + 1, ("d", 46023.5), 1.5, 17850, "UK"]]))
    with open(f"{local}/2026/05/notes.txt", "w") as f:
        f.write("not a workbook")
    rows = read_workbooks(list_workbooks(spark, folder), spread=False)
    assert rows.count() == 3
    assert sorted(r[0] for r in sheet.workbook_transactions(rows).select("Quantity").collect()) == [1, 2, 3]


def test_folder_topic_keeps_message_ids_unique(spark):
    from basketlens.session import fresh_folder
    from basketlens.sources.topics import FolderTopic

    topic = FolderTopic(fresh_folder(spark, "test-topic"))
    # Made-up message values, published twice.
    values = spark.createDataFrame([(f'{{"InvoiceNo": "{i}"}}'.encode(),) for i in range(50)], "value binary").repartition(4)
    topic.publish(values)
    topic.publish(values)
    got = topic.read(spark)
    assert got.count() == 100 == got.select("partition", "offset").distinct().count()


def test_headers_are_mapped_to_fields(spark):
    # Uploads made up for the test: the same line under other headers, in another order, and with two id columns.
    fields = {"Rechnung": "InvoiceNo", "Menge": "Quantity", "Kunde": "CustomerID", "Customer ID": "CustomerID"}
    uploads = {
        "a.xlsx": make_workbook(["Rechnung", "Menge", "Kunde"], [["7", 3, 40517], ["8", None, 40517]]),
        "b.xlsx": make_workbook(["Kunde", "Menge", "Rechnung", "Customer ID"], [[40517, 3, "7", 99]]),
        "c.xlsx": make_workbook(["menge", "Rechnung"], [[3, "7"]]),
    }
    files = spark.createDataFrame([(p, bytearray(c), len(c)) for p, c in uploads.items()], "path string, content binary, length long")

    def published(files, mapping):
        topic = FolderTopic(fresh_folder(spark, "test-mapped"))
        ingest_jobs.publish_workbooks(files, topic, mapping)
        rows = ingest_jobs.msg.decode(topic.read(spark), keep=()).collect()
        return sorted((r.InvoiceNo, r.Quantity, r.CustomerID, r.Country, r.UnitPrice) for r in rows)

    assert published(files, fields) == [("7", 0, "", "", 0.0), ("7", 3, "40517", "", 0.0), ("7", 3, "40517", "", 0.0)]
    renamed = make_workbook(["R", "M", "K"], [["7", 3, 40517], ["8", None, 40517]])
    again = spark.createDataFrame([("a.xlsx", bytearray(renamed))], "path string, content binary")
    assert published(again, {"R": "InvoiceNo", "M": "Quantity", "K": "CustomerID"}) == published(files.where("path = 'a.xlsx'"), fields)


def test_phonetic_guides_are_no_text():
    import xml.etree.ElementTree as ET

    from basketlens.sources import workbooks

    main = workbooks._MAIN.strip("{}")
    node = ET.fromstring(f'<si xmlns="{main}"><r><t>東</t></r><r><t>京</t></r><rPh><t>トウキョウ</t></rPh></si>')
    assert workbooks._text_of(node) == "東京"
