"""Hand-written bills covering the main branches of line expansion.

All rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from spendflow.schemas import BILL_SCHEMA

BASE = datetime(2021, 10, 1, tzinfo=timezone.utc)


def bill(id_, date, items, **over):
    row = {
        "id": id_, "store_id": 1, "bill_path": "p", "type": 1, "date": date, "issuer": "A", "items": items,
        "price": 100.0, "discount_price": 0.0, "service_price": 0.0, "transport_price": 0.0, "vat_price": 0.0,
        "total_price": 100.0, "is_analyzed": 1, "created_at": BASE, "updated_at": BASE + timedelta(minutes=id_),
        "deleted_at": None,
    }
    row.update(over)
    return tuple(row[f.name] for f in BILL_SCHEMA.fields)


ROWS = [
    bill(1, "5-กันยายน-2564", '[{"name":"rice","amount":2,"unit":"kg","price":30,"total":60,"type":"วัตถุดิบ"},'
         '{"name":"pan","amount":3,"price":250,"type":"อุปกรณ์"}]'),
    bill(2, "05-09-2021", "[]", total_price=120.5),
    bill(3, "29-2-2563", '[{"name":"shop","amount":"","price":"5000","total":"","type":"ค่าเช่า"}]'),
    bill(4, "1-กรกฏาคม-2564", '[{"name":null,"type":"other"}]'),
    bill(5, "1-กรกฎาคม-2564", '[{"name":"water","total":80,"type":"สาธารณูปโภค"}]'),
    bill(6, "3-มีนาคม-2565", '[{"name":"wage","total":900,"type":"ค่าตอบแทนพนักงาน"}]', store_id=None),
    bill(7, "31-2-2564", '[{"name":"x","total":10}]'),
    bill(8, "undefined-9-2564", "[]"),
    bill(9, "null", "[]"),
    bill(10, None, "[]"),
    bill(11, "5-9-2564", '[{"name":"y","total":7}]', issuer="unknown"),
    bill(12, "5-9-2564", "[]", issuer=None),
    bill(13, "5-9-2564", '[{"name":'),
    bill(14, "5-9-2564", "[ ]", total_price=9.5),
    bill(15, "5-9-2564", "[]", is_analyzed=0),
    bill(16, "5-9-2564", "[]", bill_path=None),
    bill(17, "5-9-2564", "[]", deleted_at=BASE),
    bill(18, "5-9-21", '[{"name":"z","total":1}]'),
    bill(19, "6-9-2564", '{"name":"solo","amount":" 2.5 ","price":"1,200","total":"ฟรี","type":"วัสดุ"}'),
    bill(20, "6-9-2564", '[{"name":"a","total":5},7]', store_id=2),
    bill(21, "6-9-2564", 'null', store_id=2),
    bill(22, "6-9-2564", '[{"name":"dup","total":3},{"name":"dup","total":3}]', store_id=2),
]

# (bill_id, store_id, date, issuer, name, amount, unit, price, total, type)
EXPECTED_LINES = [
    (1, 1, "2021-09-05", "A", "rice", 2.0, "kg", 30.0, 60.0, "inventory"),
    (1, 1, "2021-09-05", "A", "pan", 3.0, "", 250.0, 250.0, "equipment"),
    (2, 1, "2021-09-05", "A", "A", 1.0, "", 0.0, 120.5, "none"),
    (3, 1, "2020-02-29", "A", "shop", 1.0, "", 5000.0, 5000.0, "rent"),
    (4, 1, "2021-07-01", "A", "", 1.0, "", 0.0, 0.0, "none"),
    (5, 1, "2021-07-01", "A", "water", 1.0, "", 0.0, 80.0, "utilities"),
    (6, 0, "2022-03-03", "A", "wage", 1.0, "", 0.0, 900.0, "employee"),
    (7, 1, None, "A", "x", 1.0, "", 0.0, 10.0, "none"),
    (11, 1, "2021-09-05", "unknown", "y", 1.0, "", 0.0, 7.0, "none"),
    (12, 1, "2021-09-05", None, None, 1.0, "", 0.0, 100.0, "none"),
    (13, 1, "2021-09-05", "A", "", 1.0, "", 0.0, 0.0, "none"),
    (14, 1, "2021-09-05", "A", "A", 1.0, "", 0.0, 9.5, "none"),
    (18, 1, None, "A", "z", 1.0, "", 0.0, 1.0, "none"),
    (19, 1, "2021-09-06", "A", "solo", 2.5, "", 0.0, 0.0, "material"),
    (20, 2, "2021-09-06", "A", "", 1.0, "", 0.0, 0.0, "none"),
    (21, 2, "2021-09-06", "A", "", 1.0, "", 0.0, 0.0, "none"),
    (22, 2, "2021-09-06", "A", "dup", 1.0, "", 0.0, 3.0, "none"),
    (22, 2, "2021-09-06", "A", "dup", 1.0, "", 0.0, 3.0, "none"),
]


def bills_frame(spark, rows=ROWS):
    return spark.createDataFrame(rows, BILL_SCHEMA)
