"""Column functions of the game feed: JSON codec, lenient typing and the risk classifier.

Everything here is a native Spark expression; no Python worker is involved, so the
functions run inside whole-stage code generation on batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import GAME_FIELDS, GAME_PAYLOAD

# White space of any kind (Unicode aware) at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer, optionally followed by a dot and digits (the fraction is dropped).
_INTEGER_WITH_FRACTION = r"^[+-]?[0-9]+([.][0-9]+)?$"
# Most numbers stand alone in their text; these are found without stripping it.
_BARE_DECIMAL = _DECIMAL_NUMBER.removesuffix("$") + r"\z"
_BARE_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space of any kind (spaces, tabs, newlines, Unicode spaces) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def empty_to_null(c) -> Column:
    """``""`` becomes NULL; any other text, white space included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def normalize_label(c) -> Column:
    """NULL read as empty text, white space stripped at both ends, then lower-cased."""
    return F.lower(strip_space(F.coalesce(_col(c), F.lit(""))))


def lenient_double(c) -> Column:
    """Text to double without failing: a decimal number (after stripping) or ``NaN``; else NULL.

    Text such as ``96,5``, ``96.5%``, ``n/a`` or ``5000x`` gives NULL instead of an error,
    whatever the session's ANSI setting.
    """
    t = strip_space(c)
    return (
        F.when(_col(c).rlike(_BARE_DECIMAL), _col(c).try_cast("double"))
        .when(t == F.lit("NaN"), F.lit(float("nan")))
        .when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def reformatted_number(c) -> Column:
    """Text of a number without a percent sign at its end, and with a point for its only comma.

    ``96,5``, ``96.5%`` and `` 96,5 % `` all give ``96.5``. Text with a point keeps its commas, as in ``1,096.5``.
    """
    bare = F.regexp_replace(strip_space(c), r"(?U)\s*%\z", "")
    return F.when(bare.rlike(r"^[^,.]*,[^,.]*\z"), F.replace(bare, F.lit(","), F.lit("."))).otherwise(bare)


def lenient_int(c) -> Column:
    """Text to int without failing: an integer, or an integer with a fraction that is dropped.

    ``2019.7`` gives 2019; surrounding white space is ignored; anything else or a value
    outside the int range gives NULL.
    """
    t = strip_space(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return (
        F.when(_col(c).rlike(_BARE_INTEGER), _col(c).try_cast("int"))
        .when(t.rlike(_INTEGER_WITH_FRACTION), whole.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def parse_flag(c) -> Column:
    """True for exactly ``True``, ``true`` or ``1``; false for other text; NULL for NULL."""
    return _col(c).isin("True", "true", "1")


def risk_tier(rtp, volatility) -> Column:
    """Risk tier of a game from its typed rtp and its volatility text; the first rule wins.

    1. rtp NULL -> ``unknown``; 2. rtp below 95 -> ``high``; 3. rtp at least 97 and the
    volatility ``low`` or ``very low`` -> ``low``; 4. volatility ``high`` or ``very high`` ->
    ``high``; 5. otherwise ``medium``. NaN is neither below 95 nor at least 97 (Spark orders
    NaN above every number, so rule 3 excludes it explicitly).
    """
    r = _col(rtp)
    v = normalize_label(volatility)
    return (
        F.when(r.isNull(), F.lit("unknown"))
        .when(r < F.lit(95.0), F.lit("high"))
        .when((r >= F.lit(97.0)) & ~F.isnan(r) & v.isin("low", "very low"), F.lit("low"))
        .when(v.isin("high", "very high"), F.lit("high"))
        .otherwise(F.lit("medium"))
    )


#: A number outside strings, after what lies between it and the number before.
_BARE_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*)'

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}


def _listed(text: Column) -> Column:
    """The text read as a list, with a closing element behind it that carries a checksum of the text.

    If the text holds anything but one JSON value, the closing element is not the second of the list.
    """
    mark = F.xxhash64(text).cast("string")
    closed = F.concat(F.lit("["), text, F.lit(',{"casino":"'), mark, F.lit('"}]'))
    return F.from_json(closed, T.ArrayType(GAME_PAYLOAD), _STRICT_JSON)


def _numbers_quoted(text: Column) -> Column:
    """The text with its bare numbers as strings, which keeps them as written; NULL if it has none."""
    return F.when(F.regexp_like(text, F.lit(r'":\s*-?[0-9]')), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"'))


def _game_object(text: Column, listed: Column, with_numbers: Column) -> Column:
    """The 20 fields, or NULL if the text is not exactly one JSON object. Nested values are taken from the original text."""
    closing = F.get(listed, F.lit(1)).casino == F.xxhash64(text).cast("string")
    readable = F.is_valid_utf8(text) & F.ltrim(text).startswith("{") & (F.size(listed) == 2) & closing
    plain, numbers = F.get(listed, F.lit(0)), F.get(with_numbers, F.lit(0))

    def as_written(fields: Column) -> Column:
        nested = lambda f: F.substring(fields[f], 1, 1).isin("[", "{")
        return F.struct(*[F.when(with_numbers.isNotNull() & ~nested(f), numbers[f]).otherwise(fields[f]).alias(f) for f in GAME_FIELDS])

    # Inside transform, the 20 cases stay out of the generated code, which the JVM would not compile at that length.
    mixed = F.get(F.transform(F.array(plain), as_written), F.lit(0))
    return F.when(readable, F.when(with_numbers.isNull() & plain.isNotNull(), plain).otherwise(mixed))


def decode_game_json(value) -> Column:
    """Message bytes -> struct of the 20 game text fields.

    The bytes are read as UTF-8 and parsed as a JSON object; names match case-sensitively
    and unknown keys are ignored. A JSON string gives its text unchanged, a number or a
    boolean its JSON text. When the value is NULL, empty, not UTF-8, not valid JSON or not
    an object, every field is NULL. To decode whole tables, ``with_game_json`` parses each message only once.
    """
    text = _col(value).cast("string")
    found = _game_object(text, _listed(text), _listed(_numbers_quoted(text)))
    return F.struct(*[found[f].alias(f) for f in GAME_FIELDS])


def with_game_json(messages: DataFrame, name: str = "game_json") -> DataFrame:
    """Add the fields of each message's ``value`` as one struct, NULL if it is unreadable; see ``decode_game_json``.

    Optimised plans repeat an expression wherever its fields are used. Rows from a generator are computed once, so the
    parsers and the checks of their results stand in generators of one row each.
    """
    text = F.col("value").cast("string")
    once = lambda rows, value, column: rows.select("*", F.explode(F.array(value)).alias(column))
    quoted = once(once(messages, _listed(text), "_listed"), _numbers_quoted(text), "_quoted")
    parsed = once(quoted, F.when(F.col("_quoted").isNotNull(), _listed(F.col("_quoted"))), "_numbers")
    found = _game_object(text, F.col("_listed"), F.col("_numbers"))
    return once(parsed, found, name).drop("_listed", "_quoted", "_numbers")


def encode_game_json(*fields: str) -> Column:
    """The game fields as one UTF-8 JSON object text; ``""`` and NULL become JSON null.

    Other text is kept exactly: white space, case and non-ASCII characters are written
    unescaped. Field names are the given column names.
    """
    names = list(fields) or GAME_FIELDS
    return F.to_json(F.struct(*[empty_to_null(f).alias(f) for f in names]), {"ignoreNullFields": "false"})


def message_key(tick, i) -> Column:
    """The producer's message key ``<tick>-<i>`` in decimal digits."""
    return F.concat_ws("-", _col(tick).cast("string"), _col(i).cast("string"))
