"""Event time carried in the envelope: extraction and strict parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.envelopes import is_json_object, json_value, member

# The only accepted shape of an event time: ISO date and time with exactly three fraction
# digits and a literal Z (UTC).
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def top_level_field(value_text: Column, name: str) -> Column:
    """A top-level member of a JSON object as text, without decoding the rest.

    Strings come back unquoted with escapes resolved; numbers, booleans, objects and arrays as
    their JSON text. Null when the text is not one JSON object, lacks the member, or holds null. The last
    of repeated members counts.
    """
    value = member(json_value(value_text), name)
    kind = F.schema_of_variant(value)
    text = F.when(kind == "STRING", F.try_variant_get(value, "$", "string")).when(kind != "VOID", F.to_json(value))
    return F.when(is_json_object(value_text), text)


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` read as a UTC instant; null for any other shape or date."""
    return F.when(
        text.rlike(EVENT_TIME_PATTERN), F.try_to_timestamp(text, F.lit(_PARSE_FORMAT))
    )
