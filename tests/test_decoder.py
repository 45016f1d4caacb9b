"""Bodies that are nearly JSON, made up for these tests."""

import pytest

from marketlake.operators.bronze import bronze_rows, payload_rows, schema_validation

KEY = "raw/2026/01/02/top_100_crypto_030405.json"
GOOD = '{"id":"a","current_price":1}'


def decode(spark, body, decoder=bronze_rows):
    return decoder(spark.createDataFrame([(1, KEY, body)], "file_id long, object_key string, body string")).collect()


@pytest.mark.parametrize(
    "body",
    [
        f"[{GOOD}] trailing", f"[{GOOD}][{GOOD}]", f"[{GOOD}]]", f"[{GOOD}]}}", f'[{GOOD}],"x":1', f'[{GOOD}],"x":1,"y":2',
        f"[{GOOD}", "  \n\t ", " ", "{", GOOD, "12", "null",
    ],
)
def test_a_body_that_is_not_one_array_is_corrupt(spark, body):
    (row,) = decode(spark, body)
    assert row._corrupt_record == body and row.id is None
    assert [(r.pos, r.reject_reason) for r in decode(spark, body, schema_validation)] == [(None, "corrupt_file")]
    assert decode(spark, body, payload_rows) == []


@pytest.mark.parametrize("body", ["", "[]", " [ ] \n", None])
def test_a_body_without_records_gives_no_row(spark, body):
    assert decode(spark, body) == []


@pytest.mark.parametrize("text", ["12.50", "100.00", "1e3", "1E+3", "-0.0", "0", "-7", "0.000837", "92732.0", "12345678901234567890.123456789", "NaN", "Infinity"])
def test_numbers_keep_their_digits(spark, text):
    body = f' [{{"id": "a", "current_price" : {text}, "market_cap":"{text}", "name": "says \\"current_price\\": 5"}}] \n'
    (row,) = decode(spark, body)
    assert (row.current_price, row.market_cap, row.name) == (text, text, 'says "current_price": 5')


def test_a_repeated_key_keeps_the_row_where_the_session_allows_it(spark):
    rows = decode(spark, '[{"id":"d","id":"e"},{"id":"f"}]')
    assert [r._corrupt_record for r in rows] == [None, None] and rows[1].id == "f"
