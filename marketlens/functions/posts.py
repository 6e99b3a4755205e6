"""Parsing of JSON messages: social posts and zip-code records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import quarter_hour_label
from marketlens.functions.numbers import _col

# The 15 fields of a post message, bound by exact name.
POST_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("userid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("screenName", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followersCount", T.IntegerType()),
        T.StructField("retweetCount", T.IntegerType()),
        T.StructField("favoriteCount", T.IntegerType()),
        T.StructField("Zipcode", T.StringType()),
        T.StructField("ZipCodeType", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
    ]
)

# A zip-code record message.
ZIPCODE_SCHEMA = T.StructType(
    [
        T.StructField("Zipcode", T.IntegerType()),
        T.StructField("ZipCodeType", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
    ]
)

POST_FIELDS = [f.name for f in POST_SCHEMA.fields]


# A cast to a timestamp also takes a time alone, as of today.
FULL_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}"

_STRICT = {"allowSingleQuotes": "false"}


def _only_object(c, schema) -> Column:
    """The text parsed as the one item of a JSON array, in an array of one; its
    item is null when the text isn't a JSON object and nothing else.

    The parse is bound to a lambda, so however many fields are read from it,
    each text is parsed once."""
    text = F.trim(_col(c), F.lit(" \t\r\n"))
    items = F.from_json(F.when(text.endswith("}"), F.concat(F.lit("["), text, F.lit("]"))), T.ArrayType(schema), _STRICT)
    return F.transform(F.array(items), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def parse_json(c, schema: T.StructType) -> Column:
    """JSON text to a struct.  A field of another JSON type than its column's is
    null on its own: text and timestamps, which need a full date, come from JSON strings only.  Text that
    is not exactly one JSON object gives nulls in every field."""
    strings = {f.name for f in schema if isinstance(f.dataType, (T.StringType, T.TimestampType))}
    raw = T.StructType([T.StructField(f.name, T.VariantType() if f.name in strings else f.dataType) for f in schema])

    def typed(found: Column) -> Column:
        def field(f: T.StructField) -> Column:
            value = found[f.name]
            if f.name in strings:
                text = F.variant_get(value, "$", "string")
                value = F.when(F.schema_of_variant(value) == "STRING", text)
                if isinstance(f.dataType, T.TimestampType):
                    value = F.when(value.rlike(FULL_DATE), value).try_cast(f.dataType)
            return value.alias(f.name)

        return F.struct(*map(field, schema))

    return F.get(F.transform(_only_object(c, raw), typed), F.lit(0))


def is_json_object(c) -> Column:
    """True when the text is exactly one JSON object."""
    keys = T.MapType(T.StringType(), T.VariantType())
    return F.get(_only_object(c, keys), F.lit(0)).isNotNull()


def retweet_flag(c) -> Column:
    """1 when the retweet count is positive, else 0 (null counts as 0)."""
    return F.when(_col(c) > 0, 1).otherwise(0)


def event_day(ts) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.to_date(_col(ts))


def slot(ts) -> Column:
    """The quarter-hour label of a timestamp."""
    return quarter_hour_label(ts)


def rate_percent(numerator, denominator) -> Column:
    """round(n / d * 100, 2), half away from zero, exact; null when d is 0.

    The rounding is done in integers: ``(20000 n + d) div 2d`` hundredths.
    """
    n, d = _col(numerator).cast("long"), _col(denominator).cast("long")
    hundredths = F.try_divide(F.lit(20000) * n + d, F.lit(2) * d)
    return F.when(d > 0, F.floor(hundredths).cast("double") / F.lit(100.0))
