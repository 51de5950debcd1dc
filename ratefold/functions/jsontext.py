"""JSON text columns of the landing exports.

Landing columns such as ``provider_references``, ``service_code`` and ``npi``
hold a JSON array as text.  Elements must come out as the text written in the
file (a string without its quotes, a number exactly as written), so the
elements are cut from the original text rather than re-printed from a parsed
value, which would turn ``121.10`` into ``121.1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One JSON token of a flat array: a quoted string (with escapes) or a bare scalar.
_TOKEN = r'"(?:[^"\\]|\\.)*"|[^\s,\[\]]+'

# A JSON number, and a string without escapes: the common element forms.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"
_PLAIN_STRING = r'"[^"\\]*"'
PLAIN_TOKEN = f"{_PLAIN_STRING}|{_NUMBER}"
PLAIN_SCALAR = rf"^(?:{PLAIN_TOKEN})$"
# A flat array of such tokens.  Every repetition is possessive: the JVM engine then loops
# instead of recursing, which arrays of thousands of ids need, and never backtracks.
_PLAIN_ITEM = r'(?:"[^"\\]*+"|-?+(?:0|[1-9][0-9]*+)(?:[.][0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)\s*+'
_PLAIN_ARRAY = rf"^\[\s*+(?:{_PLAIN_ITEM}(?:,\s*+{_PLAIN_ITEM})*+)?+\]$"
_END = "end of the text"


def _plain_array_tokens(t: Column) -> tuple[Column, Column]:
    """Whether ``t`` is a flat array of plain scalars, and its tokens."""
    return t.rlike(_PLAIN_ARRAY), F.regexp_extract_all(t, F.lit(PLAIN_TOKEN), 0)


def json_value(text: Column) -> Column:
    """Parse trimmed JSON text into a variant; NULL when it is not JSON."""
    return F.try_parse_json(F.trim(text))


def parse_whole_json(t: Column) -> Column:
    """Variant of the trimmed text, NULL unless the text is one JSON value.

    The variant parser stops after the first value and ignores what follows
    (it reads '[1],[2]' as [1]).  So the text is also read as the first of two
    elements of an array: anything but one whole value gives no array, or one
    of another length, or another last element."""
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{_END}"]'))),
                             "$", "array<variant>")
    whole = (F.size(both) == 2) & (F.try_variant_get(F.get(both, F.lit(1)), "$", "string") == _END)
    return F.when(whole, F.try_parse_json(t))


def is_json_array_or_scalar(text: Column) -> Column:
    """True when the trimmed text is a JSON array or a JSON scalar (not an object)."""
    t = F.trim(text)
    v = parse_whole_json(t)
    parsed = v.isNotNull() & ~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    plain, _ = _plain_array_tokens(t)
    return F.when(plain | t.rlike(PLAIN_SCALAR), F.lit(True)).otherwise(parsed)


def _unquote(token: Column) -> Column:
    return (F.when(token == "null", F.lit(None).cast("string"))
            .when(token.startswith('"'),
                  F.try_variant_get(F.try_parse_json(token), "$", "string"))
            .otherwise(token))


def json_elements_as_text(text: Column) -> Column:
    """Elements of a JSON array (or a lone JSON scalar) as text, in order.

    NULL, blank text and text that is not JSON give NULL; ``[]`` gives an
    empty array; a scalar such as ``22`` gives a one-element array.  Strings
    lose their quotes, numbers keep their digits as written.  Nested arrays or
    objects as elements come out as JSON text.
    """
    t = F.trim(text)
    plain, tokens_plain = _plain_array_tokens(t)
    plain_array = F.transform(
        tokens_plain,
        lambda x: F.when(x.startswith('"'), F.substring(x, F.lit(2), F.length(x) - 2))
        .otherwise(x))
    plain_scalar = F.array(F.when(t.startswith('"'), F.substring(t, F.lit(2), F.length(t) - 2))
                           .otherwise(t))
    v = parse_whole_json(t)
    kind = F.schema_of_variant(v)
    parsed = F.try_variant_get(v, "$", "array<variant>")
    tokens = F.regexp_extract_all(t, F.lit(_TOKEN), 0)
    flat = F.forall(parsed, lambda e: ~F.schema_of_variant(e).rlike("^(ARRAY|OBJECT)"))
    from_tokens = F.transform(tokens, _unquote)
    from_variant = F.transform(
        parsed,
        lambda e: F.when(F.schema_of_variant(e).rlike("^(ARRAY|OBJECT)"), F.to_json(e))
        .otherwise(F.try_variant_get(e, "$", "string")))
    as_array = F.when(flat & (F.size(tokens) == F.size(parsed)), from_tokens).otherwise(from_variant)
    scalar = F.array(_unquote(t))
    return (F.when(plain, plain_array)
            .when(t.rlike(PLAIN_SCALAR), plain_scalar)
            .when(v.isNull(), F.lit(None).cast("array<string>"))
            .when(kind.startswith("ARRAY"), as_array)
            .when(kind.startswith("OBJECT"), F.lit(None).cast("array<string>"))
            .otherwise(scalar))
