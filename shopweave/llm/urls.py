"""Column expressions for parsing URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopweave.functions.text import ascii_lower

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host, or an empty string if there is none.

    The host is the text after the first ``://`` up to the next ``/``, ``?`` or ``#``.
    """
    return F.coalesce(
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), F.lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path without the query string or fragment, or an empty string if there is none."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))
