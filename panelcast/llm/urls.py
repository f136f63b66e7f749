"""Extract the host and path from a URL. Malformed URLs return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and credentials are optional. Group 1 is the host, and group 2 the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:]++)(?::\d*+)?(/[^?#]*+)?(?:[?#]|\s*+$)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host, without credentials, port or leading and trailing dots."""
    host = F.btrim(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def extract_path_segments(url: Column) -> Column:
    """Return the non-empty, percent-decoded path segments, excluding the query and fragment.

    ``.`` and ``..`` are resolved as a server would, so path traversal cannot bypass a listed path.
    """

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
        appended = F.when(segment.isin("", "."), path).otherwise(
            F.concat(path, F.array(segment))
        )
        return F.when(segment == "..", parent).otherwise(appended)

    raw_segments = F.split(F.trim(F.regexp_extract(url, _URL_PATTERN, 2)), "/")
    decoded = F.transform(
        raw_segments, lambda segment: F.coalesce(F.try_url_decode(segment), segment)
    )
    return F.aggregate(decoded, F.array().cast("array<string>"), resolve_segment)
