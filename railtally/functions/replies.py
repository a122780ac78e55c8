"""Column expressions that read lookup-service reply bodies.

A body is usable when it is one complete JSON value of the endpoint's shape.  It is
then bound to a record type by field name: missing keys give null, unknown keys are
ignored and a value of the wrong JSON type gives null for that field only.  All of
it runs in the JVM.

Well-formed bodies:

* flat: a JSON array whose elements are all objects, or one object holding the
  key ``station`` (a single record);
* envelope: a JSON object whose ``trafficsStationBean`` is an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railtally import schemas

FLAT = "flat"
ENVELOPE = "envelope"

NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end of the reply body"


def _parse(text: Column, schema: T.DataType | str) -> Column:
    return F.from_json(text, schema, _STRICT)


def is_json(body: Column) -> Column:
    """True when the body is one complete JSON value; false for null, broken text or text after the value.

    The parser stops after the first value, so the body is read as the first of two
    elements of an array: it is complete when the second one is found as well.
    """
    pair = _parse(F.concat(F.lit("["), body, F.lit(',"{}"]'.format(_END))), "array<string>")
    return F.coalesce((F.size(pair) == 2) & (F.get(pair, F.lit(1)) == _END), F.lit(False))


def _starts_with(body: Column, bracket: str) -> Column:
    return body.rlike(r"\A[ \t\r\n]*\{}".format(bracket))


def _flat_shape(body: Column) -> Column:
    # An element that is no object is read as null.
    items = _parse(body, "array<struct<station:string>>")
    single = F.map_contains_key(_parse(body, "map<string,string>"), F.lit("station"))
    return F.when(_starts_with(body, "["), F.forall(items, lambda x: x.isNotNull())).when(_starts_with(body, "{"), single)


def _envelope_shape(body: Column) -> Column:
    inner = _parse(body, "{} array<string>".format(schemas.ENVELOPE_KEY)).getField(schemas.ENVELOPE_KEY)
    return _starts_with(body, "{") & inner.isNotNull()


def _shape(body: Column, endpoint: Column | str) -> Column:
    if isinstance(endpoint, str):
        shape = _flat_shape(body) if endpoint == FLAT else _envelope_shape(body)
    else:
        shape = F.when(endpoint == FLAT, _flat_shape(body)).when(endpoint == ENVELOPE, _envelope_shape(body))
    return F.coalesce(shape, F.lit(False))


def parse_error(body: Column, endpoint: Column | str) -> Column:
    """``not_json``, ``wrong_shape`` or null for a well-formed body."""
    return F.when(~is_json(body), F.lit(NOT_JSON)).when(~_shape(body, endpoint), F.lit(WRONG_SHAPE))


def well_formed(body: Column, endpoint: Column | str) -> Column:
    """Shape check choosing the rule by endpoint (a column or a fixed name); false when not JSON."""
    return parse_error(body, endpoint).isNull()


def flat_well_formed(body: Column) -> Column:
    return well_formed(body, FLAT)


def envelope_well_formed(body: Column) -> Column:
    return well_formed(body, ENVELOPE)


def _as_sent(t: T.DataType) -> T.DataType:
    """``t`` with every text as a VARIANT, which remembers whether the service sent a text."""
    if isinstance(t, T.StringType):
        return T.VariantType()
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_as_sent(t.elementType))
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _as_sent(f.dataType)) for f in t.fields])
    return t


def _bound(value: Column, t: T.DataType) -> Column:
    """A value read as ``_as_sent(t)`` turned into ``t``; what was not sent as text is no text."""
    if isinstance(t, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
    if isinstance(t, T.ArrayType):
        return F.transform(value, lambda x: _bound(x, t.elementType))
    if isinstance(t, T.StructType):
        fields = [_bound(value.getField(f.name), f.dataType).alias(f.name) for f in t.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def flat_records(body: Column, record: T.StructType = schemas.RECORD) -> Column:
    """The record list of a well-formed flat body (a single object becomes one record)."""
    items = T.ArrayType(record)
    return _bound(_parse(body, _as_sent(items)), items)


def envelope_records(body: Column, record: T.StructType = schemas.RECORD) -> Column:
    """The ``trafficsStationBean`` list of a well-formed envelope body; an element that is no object is null."""

    def listed(items: T.DataType) -> Column:
        return _parse(body, T.StructType([T.StructField(schemas.ENVELOPE_KEY, items)])).getField(schemas.ENVELOPE_KEY)

    items = T.ArrayType(record)
    # One element that is no object makes the parser give up the whole list, which is then read again by element.
    kinds = listed(T.ArrayType(T.VariantType()))

    def element(text: Column, i: Column) -> Column:
        is_text = F.coalesce(F.schema_of_variant(F.get(kinds, i)) == "STRING", F.lit(False))
        return F.when(text.startswith("{") & ~is_text, _bound(_parse(text, _as_sent(record)), record))

    one_by_one = F.transform(listed(T.ArrayType(T.StringType())), element)
    return F.coalesce(_bound(listed(_as_sent(items)), items), one_by_one)


def records(body: Column, endpoint: Column | str) -> Column:
    if isinstance(endpoint, str):
        return flat_records(body) if endpoint == FLAT else envelope_records(body)
    return F.when(endpoint == FLAT, flat_records(body)).otherwise(envelope_records(body))


def non_null(items: Column) -> Column:
    """Drop null elements of an array."""
    return F.filter(items, lambda x: x.isNotNull())


def requested_names(request: Column) -> Column:
    """The names of a request body ``{"request":[...]}``."""
    return F.from_json(request, "request array<string>").getField("request")
