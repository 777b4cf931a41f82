"""The Spark parser against a plain-Python parser written from the rules, on
generated lines. The lines are made up for the test."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertally.operators import records

MAX_TS = 253402300799999
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def python_parse(line: str):
    """(reason, fields) by the rules, for a non-empty line."""
    tokens = line.replace('"', "").rstrip(" ").split(" ")
    if len(tokens) < 7:
        return "too_few_fields", None
    ts = tokens[0]
    if not re.fullmatch(r"[+-]?[0-9]+", ts) or not 0 <= int(ts) <= MAX_TS:
        return "bad_timestamp", None
    text = tokens[3]
    if not DECIMAL_TEXT.fullmatch(text):
        return "bad_price", None
    with localcontext() as ctx:
        ctx.prec, ctx.Emax, ctx.Emin = 200, 10_000, -10_000
        try:
            price = Decimal(text).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return "bad_price", None
    if abs(price) >= Decimal("1e16"):
        return "bad_price", None
    return None, (int(ts), tokens[1], tokens[2], price, tokens[4], tokens[5], tokens[6])


TOKENS = st.sampled_from([
    "1790813812941", "+1790813812941", "-1", "0", "253402300799999", "253402300800000",
    "9223372036854775807", "99999999999999999999", "1790813812941.0", "12a",
    "86.84", "1e3", "1E-2", "-12.505", "0.005", ".5", "5.", "NaN", "Infinity", "0x1F", "1.5d",
    "null", "1e400", "1e-400", "9999999999999999.99", "9999999999999999.995", "+3",
    "Kestrel-Scale", "湄岚川", "New Harbor", "", " ", "\t", "a\tb", "x\r", "Shop_1", '"q"',
])


@st.composite
def lines(draw):
    tokens = draw(st.lists(TOKENS, min_size=0, max_size=10))
    quoted = draw(st.booleans())
    body = " ".join(f'"{t}"' if quoted else t for t in tokens)
    return draw(st.sampled_from(["", " ", "  "])) + body + draw(st.sampled_from(["", " ", "\r"]))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines(), min_size=200, max_size=200))
def test_parser_matches_the_rules(spark, batch):
    batch = [b for b in batch if b != ""]
    rows = [(1, "orders", 0, i, None, v, None) for i, v in enumerate(batch)]
    log = spark.createDataFrame(rows, "txid bigint, topic string, topic_partition int, "
                                "msg_offset bigint, msg_key string, value string, sent_at timestamp")
    got = {r["msg_offset"]: r for r in records.parse_order_records(log).collect()}
    for i, line in enumerate(batch):
        reason, fields = python_parse(line)
        row = got[i]
        assert row["reject_reason"] == reason, repr(line)
        if fields:
            assert tuple(row[f] for f in records.ORDER_FIELDS) == fields, repr(line)
