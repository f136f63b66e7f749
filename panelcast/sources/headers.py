"""Helpers for reading CSV file names and headers."""

import csv
import re
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.filesystem import Location
from panelcast.functions.fields import RECORD_PATTERN
from panelcast.runtime import map_concurrently


def source_file_name() -> Column:
    """Return each row's decoded file name. Spark URI-encodes it but leaves plus signs literal."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def parse_header(header: str) -> list[str]:
    """Parse a header line into unquoted fields, or an empty list if its quoting is malformed."""
    return next(csv.reader([header])) if re.fullmatch(RECORD_PATTERN, header) else []


def _list_data_files(source: Location) -> list[Location]:
    if not source.is_folder():
        return [source]
    visible = (
        child for child in source.children() if not child.name.startswith(("_", "."))
    )
    return [file for child in visible for file in _list_data_files(child)]


def group_files_by_header(source: Location) -> dict[str, list[Location]]:
    """Group the data files at ``source`` by header, reading only the first line of each.

    Empty files are skipped unless all files are empty.
    """
    files = _list_data_files(source)
    if not files:
        raise FileNotFoundError(f"{source.path} holds no files.")
    groups = defaultdict(list)
    headers = map_concurrently(source.spark, Location.first_line, files)
    for file, header in zip(files, headers, strict=True):
        groups[header].append(file)
    return {
        header: group for header, group in groups.items() if header or len(groups) == 1
    }
