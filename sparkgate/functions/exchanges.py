"""Column expressions that take recorded HTTP exchanges apart.

A recorded response is the body, a newline, then the status code.  All of
these are built-in expressions (string functions and the VARIANT JSON
parser), so they run inside whole-stage codegen with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkgate.functions.numbers import NUMBER_PATTERN, strip


def status_text(response: Column) -> Column:
    """Text after the last newline, or the whole response when it has none."""
    return F.substring_index(response, "\n", -1)


def body(response: Column) -> Column:
    """Text before the last newline, or '' when there is no newline."""
    tail = status_text(response)
    return F.when(
        F.instr(response, "\n") > 0, F.left(response, F.length(response) - F.length(tail) - 1)
    ).otherwise(F.lit(""))


def status_code(response: Column) -> Column:
    """The status line as an int when it is one to three digits ('000' gives 0)."""
    text = status_text(response)
    return F.when(text.rlike(r"^[0-9]{1,3}\z"), text.cast("int"))


def elapsed_ms(start_ns: Column, end_ns: Column) -> Column:
    """Elapsed nanoseconds in milliseconds, truncated toward zero; negatives stay.

    ``div`` is exact integral division of longs, which truncates toward zero.  Times
    too far apart for a long give null.
    """
    return F.call_function("div", F.try_subtract(end_ns, start_ns), F.lit(1000000))


def path_only(path: Column) -> Column:
    """The request path without any '?query' part."""
    return F.substring_index(path, "?", 1)


def endpoint(path: Column) -> Column:
    """Path without query, each all-digit segment replaced by '{id}'."""
    segments = F.split(path_only(path), "/", -1)
    return F.array_join(
        F.transform(segments, lambda s: F.when(s.rlike(r"^[0-9]+\z"), F.lit("{id}")).otherwise(s)), "/"
    )


def json_value(text: Column) -> Column:
    """The text parsed as VARIANT when all of it is one JSON value, else null.

    The parser stops after the first complete value.  So the text must parse as the
    only element of an array and as a field of an object: whatever follows the value
    breaks one of the two.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.size(F.try_variant_get(array, "$", "array<variant>")) == 1
    return F.when(single & field.isNotNull(), F.variant_get(array, "$[0]", "variant"))


def json_object(text: Column) -> Column:
    """The text parsed as VARIANT when all of it is one JSON object, else null."""
    parsed = F.when(strip(text).startswith("{"), json_value(text))
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def json_type(value: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(value, path, "variant"))


def json_string(value: Column, path: str) -> Column:
    """A top-level field when it is a JSON string, else null."""
    return F.when(json_type(value, path) == "STRING", F.variant_get(value, path, "string"))


def json_integer(value: Column, path: str, to: str = "bigint") -> Column:
    """A field when it is a JSON integer number that fits ``to``, else null."""
    return F.when(json_type(value, path) == "BIGINT", F.try_variant_get(value, path, to))


def json_number_or_text(value: Column, path: str, to: str) -> Column:
    """A field that is a number or numeric string, cast to ``to`` (null otherwise)."""
    kind = json_type(value, path)
    numeric = kind.startswith("BIGINT") | kind.startswith("DECIMAL") | kind.startswith("DOUBLE")
    text = F.when(kind == "STRING", F.trim(F.variant_get(value, path, "string")))
    from_text = F.when(text.rlike(NUMBER_PATTERN), text.try_cast(to))
    return F.when(numeric, F.try_variant_get(value, path, to)).otherwise(from_text)
