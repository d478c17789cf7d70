"""A small statement whose rows are made up for the tests, with known results."""

from __future__ import annotations

import datetime as dt

HEADER = '"Activity Date","Process Date","Settle Date","Instrument","Description","Trans Code","Quantity","Price","Amount"'

# Invented trades of invented tickers.
RECORDS = '''"1/3/2023","1/3/2023","1/3/2023","","ACH Deposit","ACH","","","$5,000.00"
"1/3/2023","1/3/2023","1/5/2023","ACME","Acme Corp
CUSIP: 000000AA1","Buy","10","$100.00","($1,000.00)"
"1/3/2023","1/3/2023","1/5/2023","ACME","Acme Corp
CUSIP: 000000AA1","Buy","30","$104.00","($3,120.00)"
"1/3/2023","1/3/2023","1/5/2023","ACME","Acme Corp
CUSIP: 000000AA1","Sell","5","$110.00","$549.98"
"1/4/2023","1/4/2023","1/4/2023","ACME","Acme Corp
CUSIP: 000000AA1","CONV","100","",""
"1/4/2023","1/4/2023","1/6/2023","ACME","ACME 1/20/2023 Call $120.00","STO","1","$1.50","$149.97"
"1/4/2023","1/4/2023","1/5/2023","ACME","ACME 1/20/2023 Call $120.00","STO","1","$1.50","$149.97"
"1/5/2023","1/5/2023","1/6/2023","ACME","ACME 1/13/2023 Put $90.00","BTO","2","$0.40","($80.00)"
"1/9/2023","1/9/2023","1/10/2023","PEACH","PEACH 2/17/2023 Call $1,250.00","BTO","1","$3.00","($300.00)"
"1/9/2023","1/9/2023","1/10/2023","PEACH","PEACH 2/17/2023 Call $1,300.00","BTO","1","$2.00","($200.00)"
"1/10/2023","1/10/2023","1/10/2023","ACME","Lending income","SLIP","","","$0.02"
"1/13/2023","1/13/2023","1/13/2023","ACME","Option Expiration for ACME 1/13/2023 Put $90.00","OEXP","2S","",""
"1/17/2023","1/17/2023","1/17/2023","ACME","Dividend, 135 shares at 0.2","CDIV","","","$27.00"
"1/20/2023","1/20/2023","1/20/2023","ACME","ACME 1/20/2023 Call $120.00","OASGN","1","",""
"1/20/2023","1/20/2023","1/24/2023","ACME","Acme Corp
CUSIP: 000000AA1
Assigned","Sell","100","$120.00","$11,999.90"
"1/23/2023","1/23/2023","1/23/2023","","ACH Withdrawal","ACH","","","($1,200.00)"
"1/24/2023","1/24/2023","1/24/2023","","Monthly fee","GOLD","","","($4.00)"
"1/6/2023","1/5/2023","1/5/2023","BOLT","Bolt Inc
CUSIP: 000000BB2","Buy","0.250001","$40.00","($10.00)"

'''

STATEMENT = HEADER + "\n" + RECORDS

ACCOUNT = 7
FILE_ID = 1


def statement_batch(spark, texts: dict[int, str] | None = None):
    """A file register and texts for ``texts`` (file_id -> content), all of one account."""
    from brokerledger.plans.load import StatementBatch

    texts = texts or {FILE_ID: STATEMENT}
    files = spark.createDataFrame(
        [(fid, ACCOUNT, f"statement-{fid}.csv", None, None, dt.datetime(2023, 2, 1, 0, 0, fid)) for fid in texts],
        "file_id bigint, account_id bigint, file_name string, period_start date, period_end date, received_at timestamp",
    )
    content = spark.createDataFrame(list(texts.items()), "file_id bigint, content string")
    return StatementBatch(files=files, texts=content)
