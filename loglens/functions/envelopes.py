"""JSON payloads and the timestamped envelope stored in the topic log.

A payload is accepted when its text is exactly one JSON value. Spark's ``try_parse_json`` stops
after the first value and ignores what follows, so the text is parsed inside two wrappers, an
array ``[text]`` and an object ``{"v": text}``. Text that is one value plus white space parses
in both. Any text after a complete value must start with a comma to fit either wrapper, and the
array then expects a value where the object expects a member name and a colon, so no trailing
text fits both. The object wrapper also yields the parsed value itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that JSON allows around a value.
JSON_SPACE = " \t\r\n"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def json_value(text: Column) -> Column:
    """The text parsed as a variant when it is exactly one JSON value, else SQL null.

    A JSON ``null`` payload gives a variant null, which is not an SQL null.
    """
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(as_element.isNotNull(), F.try_variant_get(as_member, "$.v", "variant"))


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value (false for null text)."""
    as_member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    as_element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(as_member.isNotNull() & as_element.isNotNull(), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON value and that value is an object."""
    return is_json(text) & F.ltrim(text, F.lit(JSON_SPACE)).startswith("{")


def utc_millis_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), TIME_FORMAT)


def envelope(payload: Column, time_text: Column) -> Column:
    """The log value: ``{"action": payload, "time": time_text}`` as JSON text."""
    return F.to_json(F.struct(payload.alias("action"), time_text.alias("time")))


# A JSON text in parts: strings, numbers, and everything between them.
_JSON_PARTS = r'("(?:[^"\\]|\\.)*+"|-?[0-9][0-9.eE+-]*+|[^"0-9-]++)'


def _plain_number(number: Column) -> Column:
    """One form for all ways to write a number: 1e2, 100.0 and 100 become 100."""
    exact = number.try_cast("decimal(38,18)")
    plain = F.regexp_replace(exact.cast("string"), r"\.?0+$", "")
    same = exact.cast("double") == number.try_cast("double")
    return F.when(same, F.regexp_replace(plain, "^-0$", "0")).otherwise(number.try_cast("double").cast("string"))


def canonical_json(value: Column) -> Column:
    """A parsed value as JSON text that is equal for equal values: members sorted, numbers in one form."""
    text = F.to_json(value)
    parts = F.regexp_extract_all(text, F.lit(_JSON_PARTS), F.lit(1))
    plain = F.transform(parts, lambda p: F.when(p.rlike("^-?[0-9]"), _plain_number(p)).otherwise(p))
    # Whole numbers without a fraction or exponent, the usual case, are in that form already.
    return F.when(text.rlike("[0-9][.eE]"), F.array_join(plain, "")).otherwise(text)


def member(value: Column, name: str) -> Column:
    """A member of a parsed object as a variant (null when absent or not an object)."""
    return F.try_variant_get(value, f'$["{name}"]', "variant")



def with_parsed(df, text_col: str, json_col: str = "_json", object_col: str = "_is_object"):
    """Add the parsed value (``json_col``) and an is-one-JSON-object flag (``object_col``).

    The two wrapper parses run once per row in their own projection, so later expressions
    reuse them instead of parsing the text again.
    """
    text = F.col(text_col)
    staged = df.withColumns(
        {
            "_as_member": F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))),
            "_as_element_ok": F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull(),
        }
    )
    valid = F.col("_as_member").isNotNull() & F.col("_as_element_ok")
    return staged.withColumns(
        {
            json_col: F.when(valid, F.try_variant_get(F.col("_as_member"), "$.v", "variant")),
            object_col: F.coalesce(valid & F.ltrim(text, F.lit(JSON_SPACE)).startswith("{"), F.lit(False)),
        }
    ).drop("_as_member", "_as_element_ok")
