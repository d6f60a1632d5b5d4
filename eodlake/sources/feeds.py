"""Split saved JSON feed responses into one row per delivered record.

Bodies are parsed into Spark's VARIANT type to find the record array and which
elements are objects; array elements keep their position, and each object
element becomes a ``map<string,string>`` of member texts (strings unchanged,
numbers as written, other values as compact JSON, JSON null as NULL), read with
Spark's JSON reader. Nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,string>"
#: A number outside of strings, after everything since the number before it.
_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_MARKS = [chr(0xE000 + n) for n in range(8)]  # private characters
_FAILED_ITEM_TYPE = "array<struct<position:int,record:map<string,string>,payload:string>>"


def _member_path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def _first_char(body: Column) -> Column:
    return F.regexp_extract(body, r"^[ \t\r\n]*(.)", 1)


def _with_quoted_numbers(responses: DataFrame) -> DataFrame:
    """Add ``_quoted``: the body with each number as text after a mark that the body doesn't contain, and ``_mark``.

    Parsing would write numbers anew (1.50 as 1.5); text stays as it is.
    """
    free = [(F.lit(mark), ~F.col("body").contains(mark) & ~F.lower("body").contains(f"\\u{ord(mark):x}")) for mark in _MARKS]
    return (responses.withColumn("_mark", F.coalesce(*[F.when(unused, mark) for mark, unused in free]))
            .withColumn("_quoted", F.regexp_replace(F.col("body"), F.lit(_NUMBER), F.concat(F.lit('$1"'), F.col("_mark"), F.lit('$2"')))))


def _as_written(value: Column, mark: Column) -> Column:
    """A member's text without the marks and quotes that its numbers got."""
    nested = F.regexp_replace(value, F.concat(F.lit('"'), mark, F.lit('([^"]*)"')), F.lit("$1"))
    return F.when(value.startswith(mark), F.substring(value, F.lit(2), F.length(value))).otherwise(nested)


def _element_texts(array_text: Column) -> Column:
    """The elements of a JSON array as JSON text."""
    return F.from_json(array_text, "array<string>")


def _object_items(elements: Column, texts: Column, mark: Column) -> Column:
    """Array of (position, record, payload) for the object elements, positions counting every element.

    ``elements`` (VARIANT) decides which elements are objects and gives the
    payload with members sorted by name; ``texts`` (the same elements as JSON
    text, numbers quoted) gives the record values.
    """
    indexed = F.transform(
        elements,
        lambda x, i: F.struct(
            i.cast("int").alias("position"),
            F.when(F.try_variant_get(x, "$", "map<string,variant>").isNotNull(),
                   F.transform_values(F.from_json(F.element_at(texts, i + 1), RECORD_TYPE),
                                      lambda _, value: _as_written(value, mark))).alias("record"),
            F.to_json(x).alias("payload")))
    return F.filter(indexed, lambda s: s["record"].isNotNull())


def unwrap_feed(responses: DataFrame, data_key: str = "data") -> DataFrame:
    """Rows of responses whose body is a JSON list, or an object holding a list under ``data_key``.

    A response with any other body (invalid JSON, a scalar, an object without the
    list) gives one row with ``ok`` false, ``position`` -1 and a NULL record.
    Output: response_id, requested_date, position, ok, record.
    """
    v = F.try_parse_json(F.col("body"))
    as_array = F.try_variant_get(v, "$", "array<variant>")
    under_key = F.try_variant_get(v, _member_path(data_key), "array<variant>")
    elements = F.coalesce(as_array, under_key)
    quoted = F.col("_quoted")
    texts = (F.when(as_array.isNotNull(), _element_texts(quoted))
             .otherwise(_element_texts(F.get_json_object(quoted, f"$.{data_key}"))))
    staged = _with_quoted_numbers(responses).select("response_id", "requested_date", "_mark", elements.alias("_elements"), texts.alias("_texts"))
    items = F.when(F.col("_elements").isNotNull(), _object_items(F.col("_elements"), F.col("_texts"), F.col("_mark")))
    out = (staged.select("response_id", "requested_date",
                         F.col("_elements").isNotNull().alias("ok"),
                         F.explode(F.coalesce(items, _failed_items())).alias("_item"))
           .select("response_id", "requested_date",
                   F.col("_item.position").alias("position"), "ok",
                   F.col("_item.record").alias("record")))
    return out


def _failed_items() -> Column:
    return F.array(F.struct(F.lit(-1).alias("position"),
                            F.lit(None).cast(RECORD_TYPE).alias("record"),
                            F.lit(None).cast("string").alias("payload"))).cast(_FAILED_ITEM_TYPE)


def unwrap_status_feed(responses: DataFrame, status_key: str = "status",
                       success_values: tuple[str, ...] = ("000",), list_key: str = "list") -> DataFrame:
    """As :func:`unwrap_feed`, with a vendor status check on object bodies.

    An object whose status member is present and not a success value fails with
    its ``message``, else ``msg``, else 'unknown error'. Records come from the
    list key, else ``data``; any other shape fails with 'unsupported format'.
    Output: response_id, requested_date, position, ok, error, record, and
    ``payload``, the element as JSON text with members sorted by name.
    """
    body = F.col("body")
    v = F.try_parse_json(body)
    first = _first_char(body)
    is_array = v.isNotNull() & (first == F.lit("["))
    is_object = v.isNotNull() & (first == F.lit("{"))
    status = F.try_variant_get(v, _member_path(status_key), "string")
    message = F.coalesce(
        F.nullif(F.try_variant_get(v, _member_path("message"), "string"), F.lit("")),
        F.nullif(F.try_variant_get(v, _member_path("msg"), "string"), F.lit("")),
        F.lit("unknown error"))
    if success_values:
        status_failed = is_object & status.isNotNull() & ~status.isin(list(success_values))
    else:
        status_failed = F.lit(False)
    under_list = F.try_variant_get(v, _member_path(list_key), "array<variant>")
    listed = F.coalesce(under_list, F.try_variant_get(v, _member_path("data"), "array<variant>"))
    elements = (F.when(is_array, F.try_variant_get(v, "$", "array<variant>"))
                .when(is_object & ~status_failed, listed))
    quoted = F.col("_quoted")
    texts = (F.when(is_array, _element_texts(quoted))
             .when(under_list.isNotNull(), _element_texts(F.get_json_object(quoted, f"$.{list_key}")))
             .otherwise(_element_texts(F.get_json_object(quoted, "$.data"))))
    error = (F.when(status_failed, message)
             .when(elements.isNull(), F.lit("unsupported format")))
    staged = _with_quoted_numbers(responses).select("response_id", "requested_date", "_mark", elements.alias("_elements"), texts.alias("_texts"),
                              error.alias("error"))
    items = F.when(F.col("error").isNull(), _object_items(F.col("_elements"), F.col("_texts"), F.col("_mark")))
    return (staged.select("response_id", "requested_date", F.col("error").isNull().alias("ok"), "error",
                          F.explode(F.coalesce(items, _failed_items())).alias("_item"))
            .select("response_id", "requested_date", F.col("_item.position").alias("position"),
                    "ok", "error", F.col("_item.record").alias("record"),
                    F.col("_item.payload").alias("payload")))


def unwrap_feed_rows(instrument_feed: DataFrame, calendar_feed: DataFrame) -> DataFrame:
    """Both dictionary feeds unwrapped, tagged 'instrument' or 'calendar'."""
    return (unwrap_feed(instrument_feed).select(F.lit("instrument").alias("feed"), "*")
            .unionByName(unwrap_feed(calendar_feed).select(F.lit("calendar").alias("feed"), "*")))
