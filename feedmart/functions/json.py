"""JSON handling for fetched pages and stored payloads.

Bodies are parsed with an explicit schema. ``results`` is read as an array of strings:
Spark keeps each element's full JSON text (unknown fields, nulls, nested arrays and
non-ASCII text), so a record can be stored whole and parsed again later.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

# What the pipeline reads from a page body. The corrupt-record column catches bodies
# that do not fit (malformed JSON, or ``results`` that is not an array).
PAGE_SCHEMA = "struct<next: string, results: array<string>, _corrupt_record: string>"
# Whatever is no number, strings as a whole, and then a number.
_NUMBER_AFTER_OTHERS = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
_PAGE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}


def parse_page(body: Column) -> Column:
    """Body as ``struct<next, results, _corrupt_record>``; null unless it is one JSON document."""
    return F.when(is_one_document(body), F.from_json(body, PAGE_SCHEMA, _PAGE_OPTIONS))


def is_one_document(text: Column) -> Column:
    """False when anything follows the first JSON value, which the parser would not notice.

    The text is read as the first of two values, the second being its own hash. Whatever
    closes or adds a value in the text puts something else in the second place.
    """
    mark = F.xxhash64(text).cast("string")
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "$[1]") == mark, F.lit(False))


def is_valid_json(text: Column, parsed_page: Column | None = None) -> Column:
    """True when the text is well-formed JSON of any kind."""
    ok_variant = F.try_parse_json(text).isNotNull()
    if parsed_page is None:
        return ok_variant & is_one_document(text)
    fits = parsed_page.isNotNull() & parsed_page["_corrupt_record"].isNull()
    return (ok_variant & is_one_document(text)) | fits


def page_problem(body: Column) -> Column:
    """Why a page would abort an ingest: ``'malformed'``, ``'no results'`` or null."""
    page = parse_page(body)
    return (F.when(~is_valid_json(body, page), F.lit("malformed"))
             .when(page["results"].isNull(), F.lit("no results")))


def next_link(page: Column) -> Column:
    """The page's ``next`` link, or null when it is missing, null or empty."""
    nxt = page["next"]
    return F.when(nxt.isNotNull() & (nxt != F.lit("")), nxt)


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object (not an array, scalar or invalid text)."""
    return F.json_object_keys(text).isNotNull()


def field_text(doc: Column, field: str) -> Column:
    """A top-level field of a JSON object: strings unescaped, other values as compact JSON.

    Any name can be asked for, and numbers keep all their digits. Null when the field is
    absent or JSON null, or the document is not an object.
    """
    def read_as(kind: DataType, doc: Column = doc) -> Column:
        return F.from_json(doc, StructType([StructField(field, kind)]))[field]

    text = read_as(StringType())
    # a string may look like an array or object; only a real one can be read as one
    nested = (text.startswith("[") & read_as(ArrayType(StringType())).isNotNull()
              | text.startswith("{") & read_as(MapType(StringType(), StringType())).isNotNull())
    # the parser rounds fractions, but not if they stand in quotes
    exact = read_as(StringType(), F.regexp_replace(doc, _NUMBER_AFTER_OTHERS, '$1"$2"'))
    return F.when(nested, F.get_json_object(text, "$")).when(text.rlike("^-?[0-9]+[.eE]"), exact).otherwise(text)


def to_json_keep_nulls(struct: Column) -> Column:
    """Serialise a struct keeping null fields; non-ASCII text is written as is."""
    return F.to_json(struct, {"ignoreNullFields": "false"})
