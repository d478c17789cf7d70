"""Column names, types, key and transaction-code sets of the ledger."""

from __future__ import annotations

from pyspark.sql import types as T

QUANTITY_TYPE = T.DecimalType(18, 6)
PRICE_TYPE = T.DecimalType(18, 4)
AMOUNT_TYPE = T.DecimalType(18, 2)

# The nine positional fields of a statement record, in file order.
STATEMENT_FIELDS = [
    "activity_date",
    "process_date",
    "settle_date",
    "instrument",
    "description",
    "trans_code",
    "quantity",
    "price",
    "amount",
]

# Header line fields of a statement file, in file order.
STATEMENT_HEADER = [
    "Activity Date",
    "Process Date",
    "Settle Date",
    "Instrument",
    "Description",
    "Trans Code",
    "Quantity",
    "Price",
    "Amount",
]

DATE_FIELDS = ["activity_date", "process_date", "settle_date"]
TEXT_FIELDS = ["instrument", "description", "trans_code"]

LEDGER_COLUMNS = [
    "account_id",
    "activity_date",
    "process_date",
    "settle_date",
    "instrument",
    "description",
    "trans_code",
    "quantity",
    "price",
    "amount",
    "source",
]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("process_date", T.DateType()),
        T.StructField("settle_date", T.DateType()),
        T.StructField("instrument", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("trans_code", T.StringType()),
        T.StructField("quantity", QUANTITY_TYPE),
        T.StructField("price", PRICE_TYPE),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("source", T.StringType()),
    ]
)

# The natural key of a ledger row; NULL equals NULL in every comparison.
KEY = [
    "account_id",
    "activity_date",
    "instrument",
    "description",
    "trans_code",
    "quantity",
    "price",
    "amount",
]

# Transaction codes, matched exactly (case-sensitive, untrimmed).
STOCK_CODES = ["Buy", "Sell"]
OPTION_CODES = ["STO", "STC", "BTO", "BTC"]
EXPIRY_CODE = "OEXP"
ASSIGNMENT_CODE = "OASGN"
# Codes that open an option position and codes that close one (a trade, an expiry or an assignment).
OPENING_CODES = ["BTO", "STO"]
CLOSING_CODES = ["STC", "BTC", "OEXP", "OASGN"]
LENDING_CODE = "SLIP"
SPLIT_CODE = "SPR"

SOURCE_REPORT = "Report"
SOURCE_MANUAL = "Manual"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.IntegerType()),
    ]
    + [T.StructField(f, T.StringType()) for f in STATEMENT_FIELDS]
    + [
        T.StructField("extra_fields", T.ArrayType(T.StringType())),
        T.StructField("n_fields", T.IntegerType()),
    ]
)
