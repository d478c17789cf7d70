"""Importing database dumps, made up for the test, into a lasting ledger."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from brokerledger.plans.books import open_ledger
from brokerledger.plans.dumps import import_dumps

HEADER = "activity_date,process_date,settle_date,instrument,description,trans_code,quantity,price,amount,source\n"
GOOD = (
    HEADER
    + '2024-01-02,2024-01-02,,ACME,"Acme, ""A""\nCUSIP: 1",Buy,2.500000,10.0000,-25.00,\n'
    + '2024-01-02,2024-01-01,2024-01-04,ACME,"Acme, ""A""\nCUSIP: 1",Buy,2.5,10,-25,Report\n'
    + '2024-01-03,,,"",ACH Deposit,ACH,NaN,NaN,100.00,Manual\n'
)
BAD = HEADER + "2024-13-02,,,ACME,a,Buy,1,1,1,\n2024-01-02,,,ACME,a,Buy,one,1,1,\n2024-01-02,,,,a,Buy,1,1,1,\n2024-01-02,,\n"


def test_dumps_are_imported_once(spark, tmp_path):
    dumps = spark.createDataFrame([(1, GOOD), (2, BAD), (3, HEADER + '2024-01-02,"never closed\n'), (4, HEADER)], "account_id long, content string")
    ledger = open_ledger(spark, str(tmp_path))
    assert import_dumps(dumps, ledger, f"{tmp_path}/first", "first").count() == 2
    day = date(2024, 1, 2)
    assert sorted(map(tuple, ledger.read().collect())) == [
        (1, day, date(2024, 1, 1), date(2024, 1, 4), "ACME", 'Acme, "A"\nCUSIP: 1', "Buy", Decimal("2.5"), Decimal(10), Decimal(-25), "Report"),
        (1, date(2024, 1, 3), None, None, "", "ACH Deposit", "ACH", None, None, Decimal(100), "Manual"),
    ]
    refused = {(r.account_id, r.record_no): r.reject_reason for r in spark.read.parquet(f"{tmp_path}/first/quarantine").collect()}
    assert refused == {
        (2, 1): "unreadable activity_date", (2, 2): "unreadable quantity", (2, 3): "missing instrument", (2, 4): "wrong number of fields", (3, None): "open quote"
    }
    assert import_dumps(dumps, ledger, f"{tmp_path}/again", "again").count() == 0
