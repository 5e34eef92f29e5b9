"""Message decoding and tokenizing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGE_JSON = "sender string, receiver string, message string"


def decode_utf8(payload: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD instead of failing the task."""
    return F.make_valid_utf8(payload.cast("string"))


# One pair of braces with only white space around it: nothing can follow such an object.
ONE_OBJECT = r"\A[ \t\r\n]*\{[^{}'\x00-\x1f]*\}[ \t\r\n]*\z"


def is_one_json_value(text: Column) -> Column:
    """True when the whole text is one JSON value, else false.

    Spark's JSON functions stop reading at a value's end and accept whatever follows. So the text is
    read as an element of a list, once alone and once before another: a text that closes the list
    itself gives the same length both times.
    """
    def length(after: str) -> Column:
        listed = F.concat(F.lit("["), text, F.lit(f"{after}]"))
        return F.size(F.from_json(listed, "array<string>", {"allowSingleQuotes": "false"}))

    return F.coalesce((length("") == 1) & (length(",0") == 2), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object, else false."""
    alone = F.when(text.rlike(ONE_OBJECT), True).otherwise(is_one_json_value(text))
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False))


def is_json_strings(text: Column) -> Column:
    """True when the whole text is a JSON array that holds strings only, or nothing."""
    kind = F.schema_of_variant(F.try_parse_json(text)).isin("ARRAY<STRING>", "ARRAY<VOID>")
    no_null = ~F.exists(F.from_json(text, "array<string>"), lambda w: w.isNull())
    return F.coalesce(kind & no_null, F.lit(False)) & is_one_json_value(text)


def digits_to_long(text: Column) -> Column:
    """A JSON id (string or number text) as a long when it is all ASCII digits and fits."""
    # \z, not $: a trailing newline must not pass as a digit string.
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long"))


def tokens(text: Column) -> Column:
    """Split on each single space; punctuation stays attached, repeated spaces give ''."""
    return F.split(text, " ", -1)
