"""Reading statement texts: quoting, multi-line fields, ragged and unreadable files."""

from __future__ import annotations

from brokerledger.sources.statements import (
    OPEN_QUOTE,
    STRAY_QUOTE,
    parse_records,
    ragged_records,
    unreadable_files,
)

from golden import HEADER, STATEMENT


def _texts(spark, contents):
    return spark.createDataFrame(list(enumerate(contents, start=1)), "file_id bigint, content string")


def test_golden_statement_has_eighteen_records(spark):
    recs = parse_records(_texts(spark, [STATEMENT])).orderBy("record_no").collect()
    assert len(recs) == 18
    assert [r.record_no for r in recs] == list(range(1, 19))
    assert all(r.n_fields == 9 and r.extra_fields is None for r in recs)
    assert recs[1].description == "Acme Corp\nCUSIP: 000000AA1"
    assert recs[14].description == "Acme Corp\nCUSIP: 000000AA1\nAssigned"
    assert recs[0].instrument == "" and recs[0].amount == "$5,000.00" and recs[0].quantity == ""
    assert recs[11].quantity == "2S"


def test_headerless_read_keeps_first_line(spark):
    recs = parse_records(_texts(spark, [STATEMENT]), header=False).orderBy("record_no").collect()
    assert len(recs) == 19
    assert recs[0].activity_date == "Activity Date"


def test_doubled_quotes_and_unquoted_fields(spark):
    text = HEADER + '\n"1/3/2023","1/3/2023","1/3/2023","X","say ""hi""",Buy,1,"$1.00","($1.00)"\n'
    (rec,) = parse_records(_texts(spark, [text])).collect()
    assert rec.description == 'say "hi"'
    assert rec.trans_code == "Buy" and rec.quantity == "1"


def test_ragged_records(spark):
    ten = '"1/3/2023","1/3/2023","1/3/2023","X","d","Buy","1","$1.00","($1.00)","tenth"'
    eight = '"1/3/2023","1/3/2023","1/3/2023","X","d","Buy","1","$1.00"'
    lone = '""'
    text = "\n".join([HEADER, ten, eight, lone]) + "\n"
    recs = {r.record_no: r for r in parse_records(_texts(spark, [text])).collect()}
    assert recs[1].n_fields == 10 and recs[1].extra_fields == ["tenth"] and recs[1].amount == "($1.00)"
    assert recs[2].n_fields == 8 and recs[2].amount is None
    assert recs[3].n_fields == 1 and recs[3].activity_date == "" and recs[3].process_date is None
    ragged = {r.record_no: r.short for r in ragged_records(parse_records(_texts(spark, [text]))).collect()}
    assert ragged == {1: False, 2: True, 3: True}


def test_unreadable_files_give_no_records(spark):
    good = STATEMENT
    stray = HEADER + '\n"x"y","a"\n'
    open_quote = HEADER + '\n"1/3/2023","never closed\n'
    texts = _texts(spark, [good, stray, open_quote])
    reasons = {r.file_id: r.reason for r in unreadable_files(texts).collect()}
    assert reasons == {2: STRAY_QUOTE, 3: OPEN_QUOTE}
    counts = {r.file_id: r["count"] for r in parse_records(texts).groupBy("file_id").count().collect()}
    assert counts == {1: 18}


def test_blank_lines_and_missing_final_newline(spark):
    body = STATEMENT.rstrip("\n")
    assert parse_records(_texts(spark, [body])).count() == 18
    assert parse_records(_texts(spark, [STATEMENT + "\n\n"])).count() == 18
