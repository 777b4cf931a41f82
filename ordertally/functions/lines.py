"""Column expressions for the order wire line.

A wire line is seven double-quoted fields separated by single spaces::

    "ts_ms" "consumer" "product_name" "price" "country" "province" "city"

The quotes protect nothing: every double quote is deleted before the line is
split, so this is not CSV. All expressions here are built-in Spark functions,
so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertally.schemas import MONEY

# Field names of a wire line, in the order they appear.
LINE_FIELDS = ("ts_ms", "consumer", "product_name", "price", "country", "province", "city")
TEXT_FIELDS = ("consumer", "product_name", "country", "province", "city")

# Largest accepted event time: 9999-12-31T23:59:59.999Z in epoch milliseconds.
MAX_TS_MS = 253402300799999

# Java regular expressions (``\z`` is the true end of input; ``$`` would also
# match before a final line terminator such as a trailing carriage return).
SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Reject reasons, in the order they are checked.
TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_PRICE = "bad_price"


def line_tokens(value: Column) -> Column:
    """Delete every double quote and trailing spaces, then split at each space.

    Empty tokens between two spaces are kept; an all-space line becomes the
    single empty token.
    """
    # replace() deletes a literal substring with a byte search; it is far
    # cheaper per row than translate(), which maps every character.
    return F.split(F.rtrim(F.replace(value, F.lit('"'), F.lit(""))), " ")


def timestamp_token_valid(token: Column) -> Column:
    """True when the token is a signed base-10 integer from 0 to MAX_TS_MS."""
    as_long = token.try_cast("bigint")
    return (token.rlike(SIGNED_INTEGER) & as_long.isNotNull()
            & as_long.between(0, MAX_TS_MS))


def price_token_value(token: Column) -> Column:
    """The token as DECIMAL(18,2), rounded half away from zero; null if invalid.

    Only plain decimal text with an optional exponent is read: NaN, Infinity,
    hexadecimal, type suffixes and values beyond DECIMAL(18,2) give null.
    """
    return F.when(token.rlike(DECIMAL_NUMBER), token.try_cast(MONEY))


def token_checks(tokens: Column) -> dict[str, Column]:
    """First stage of parsing: token count and the two typed tokens.

    ``_ts`` and ``_price`` are null when their token is invalid.
    """
    ts_token = F.get(tokens, 0)
    return {
        "_n": F.size(tokens),
        "_ts": F.when(timestamp_token_valid(ts_token), ts_token.try_cast("bigint")),
        "_price": price_token_value(F.get(tokens, 3)),
    }


def reject_reason(n_tokens: Column, ts: Column, price: Column) -> Column:
    """Second stage: the first failing check, or null for a good line."""
    return (F.when(n_tokens < 7, F.lit(TOO_FEW_FIELDS))
            .when(ts.isNull(), F.lit(BAD_TIMESTAMP))
            .when(price.isNull(), F.lit(BAD_PRICE)))


def typed_fields(tokens: Column, ts: Column, price: Column, accepted: Column) -> dict[str, Column]:
    """Third stage: the seven typed fields, null on rejected lines."""
    return {
        "ts_ms": F.when(accepted, ts),
        "consumer": F.when(accepted, F.get(tokens, 1)),
        "product_name": F.when(accepted, F.get(tokens, 2)),
        "price": F.when(accepted, price),
        "country": F.when(accepted, F.get(tokens, 4)),
        "province": F.when(accepted, F.get(tokens, 5)),
        "city": F.when(accepted, F.get(tokens, 6)),
    }


def unencodable(*texts: Column) -> Column:
    """True when any text cannot travel in a wire line unchanged.

    A space, a double quote, a line feed or a carriage return would change the
    tokens on the way back, and so would a null.
    """
    bad = F.lit(False)
    for text in texts:
        bad = bad | text.isNull() | text.rlike('[ "\n\r]')
    return bad


def encode_line(ts_ms: Column, consumer: Column, product_name: Column, price: Column,
                country: Column, province: Column, city: Column) -> Column:
    """The quoted seven-field line, or null when a value cannot be carried.

    Prices are written in plain notation with exactly two decimals.
    """
    price_text = price.cast(MONEY).cast("string")
    line = F.concat(
        F.lit('"'),
        F.concat_ws('" "', ts_ms.cast("string"), consumer, product_name, price_text,
                    country, province, city),
        F.lit('"'),
    )
    refused = (unencodable(consumer, product_name, country, province, city)
               | ts_ms.isNull() | price.isNull() | (city == ""))
    return F.when(~refused, line)
