"""Column expressions that turn a recorded classifier response into tags.

All parsing stays in the JVM: the reply text is assembled with array functions
and regular expressions, and JSON is parsed with Spark's strict VARIANT parser
(double quotes only; no comments, NaN, leading zeros or trailing commas).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space of a reply: space, tab, CR and LF. \A and \z anchor the whole text.
_STRIP = r"\A[ \t\r\n]+|[ \t\r\n]+\z"
_LEADING_FENCE = r"\A```(?:json)?"
_TRAILING_FENCE = r"```\z"

# A closing element appended after the reply before parsing. The VARIANT parser
# stops after the first complete value, so the reply counts as exactly one JSON
# array only when the wrapped text parses as [reply, SENTINEL] in full.
_SENTINEL = "end-of-reply"

TAG_MEMBERS = ("sentiment", "root_cause", "urgency", "summary")


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, _STRIP, "")


def reply_text(content: Column) -> Column:
    """Join the text of ``type = 'text'`` blocks in order, then strip white space and fences.

    Order: strip; drop one leading fence (a ```json fence, else a bare one); drop
    one trailing fence; strip again. Prose around the JSON is kept. Null content
    gives null; a block with null text counts as empty.
    """
    texts = F.transform(
        F.filter(content, lambda b: b["type"] == "text"), lambda b: F.coalesce(b["text"], F.lit(""))
    )
    text = _strip(F.array_join(texts, ""))
    text = F.regexp_replace(text, _LEADING_FENCE, "")
    text = F.regexp_replace(text, _TRAILING_FENCE, "")
    return F.when(content.isNotNull(), _strip(text))


def wrapped_reply(reply: Column) -> Column:
    """The reply parsed as the VARIANT ``[reply, SENTINEL]``; null when that is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), reply, F.lit(f',"{_SENTINEL}"]')))


def reply_elements(wrapped: Column) -> Column:
    """From :func:`wrapped_reply`: the elements (``array<variant>``) when the reply is
    exactly one JSON array, else null. Keep ``wrapped`` in its own column so the
    parse runs once."""
    whole = F.try_variant_get(wrapped, "$", "array<variant>")
    complete = (F.array_size(whole) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_SENTINEL))
    return F.when(complete, F.try_variant_get(wrapped, "$[0]", "array<variant>"))


def strict_json_array(reply: Column) -> Column:
    """The elements when ``reply`` is exactly one JSON array, else null (single expression)."""
    return reply_elements(wrapped_reply(reply))


def is_json_object(element: Column) -> Column:
    return F.coalesce(F.schema_of_variant(element).startswith("OBJECT<"), F.lit(False))


def member(element: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as a VARIANT (null when absent)."""
    return F.variant_get(element, f"$.{name}", "variant")


def variant_string(value: Column) -> Column:
    """The value when it is a JSON string; null for any other type or when absent."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def string_member(element: Column, name: str) -> Column:
    """The member's value when it is a JSON string; null when absent or of another type."""
    return variant_string(member(element, name))
