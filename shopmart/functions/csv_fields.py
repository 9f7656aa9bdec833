"""Column expressions that read one line of the event CSV into typed fields.

The whole parse is built-in Spark expressions (regular expressions, casts and
higher-order array functions), so it runs inside generated code with no Python
worker. Rules:

* a trailing carriage return is not data;
* fields split at commas outside double quotes; enclosing quotes are removed
  and a doubled quote inside stands for one;
* fields map in order to the nine event columns; missing trailing fields are
  null, fields past the ninth are ignored, an empty field is null;
* times read ``YYYY-MM-DD HH:MM:SS UTC`` as UTC; ids read as 64-bit integers;
  prices read decimal numbers with an optional exponent, and ``NaN``; anything
  else (or a value beyond the double range) is null;
* text fields keep every character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopmart.sources.tables import EVENT_COLUMNS

# The header line of every landed event file.
EVENT_HEADER = ",".join(EVENT_COLUMNS)

# Runs of ordinary characters and quoted sections, never given back once read: a field's
# length does not matter. A quote that is never closed is an ordinary character.
_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'
_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC$"
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

INTEGER_FIELDS = ("product_id", "category_id", "user_id")
TEXT_FIELDS = ("event_type", "category_code", "brand", "user_session")
REQUIRED_FIELDS = ("product_id", "category_id", "price", "user_id")


def without_cr(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def is_blank(text: Column) -> Column:
    return F.trim(text) == ""


def is_header(text: Column) -> Column:
    return text == F.lit(EVENT_HEADER)


def split_fields(text: Column) -> Column:
    """Array of the line's fields, quotes resolved.

    A comma is put in front of the line so every field (the first included) is
    a non-empty ``,field`` match of one regular expression.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based), null when missing or empty."""
    v = F.get(fields, i)
    return F.when(v != "", v)


def parse_time(v: Column) -> Column:
    ok = v.rlike(_TIME)
    text = F.regexp_replace(v, " UTC$", "+00:00")
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def parse_integer(v: Column) -> Column:
    return F.when(v.rlike(_INTEGER), v.try_cast("bigint"))


def parse_price(v: Column) -> Column:
    number = F.when(v.rlike(_DECIMAL), v.try_cast("double"))
    finite = F.when(number.isNotNull() & (F.abs(number) != F.lit(float("inf"))), number)
    return F.when(v == "NaN", F.lit(float("nan"))).otherwise(finite)


def typed_columns(fields: Column) -> list[Column]:
    """The nine typed event columns from an array of fields."""
    raw = {name: field(fields, i) for i, name in enumerate(EVENT_COLUMNS)}
    out = []
    for name in EVENT_COLUMNS:
        v = raw[name]
        if name == "event_time":
            c = parse_time(v)
        elif name in INTEGER_FIELDS:
            c = parse_integer(v)
        elif name == "price":
            c = parse_price(v)
        else:
            c = v
        out.append(c.alias(name))
    return out


def bad_value(fields: Column) -> Column:
    """True when a non-empty time, id or price field does not read as its type."""
    cond = F.lit(False)
    for i, name in enumerate(EVENT_COLUMNS):
        v = field(fields, i)
        if name == "event_time":
            parsed = parse_time(v)
        elif name in INTEGER_FIELDS:
            parsed = parse_integer(v)
        elif name == "price":
            parsed = parse_price(v)
        else:
            continue
        cond = cond | (v.isNotNull() & parsed.isNull())
    return cond
