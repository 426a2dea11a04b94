"""Record keys taken from API links such as ``https://host/api/people/12/``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_key(url: Column) -> Column:
    """Text after the last '/' once all trailing '/' are stripped.

    ``/12``, ``/12/`` and ``/12///`` give ``'12'``; ``/007/`` gives ``'007'``; a query
    string stays part of the key. A null link gives null.
    """
    return F.substring_index(F.regexp_replace(url, "/+$", ""), "/", -1)


def integer_key(key: Column) -> Column:
    """A key text as a bigint when it is all digits, else null."""
    return F.when(key.rlike("^[0-9]+$"), key.try_cast("bigint"))


def url_key_id(url: Column) -> Column:
    """The key of a link as a bigint when it is all digits, else null."""
    return integer_key(url_key(url))


def link_id(url: Column) -> Column:
    """Id of an optional link: null when the link is missing, null or empty."""
    return F.when(url.isNotNull() & (url != F.lit("")), url_key_id(url))


def object_key(entity: Column, key: Column) -> Column:
    """Landing object name ``<entity>/<key>.json``."""
    return F.concat(entity, F.lit("/"), key, F.lit(".json"))
