"""Atomic, versioned writes on a plain file system.

An output is a folder of numbered versions, such as ``000001-full``. Each write goes to a new
version, which is committed only once it contains the ``_FINISHED`` marker. Nothing is overwritten,
renamed or deleted, so a job can safely stop at any point or read a table while replacing it.
Concurrent writers to the same output are not supported.

A version may include metadata. Its ``sources`` entry records the inputs and settings that it was
built from, so that a job can detect stale results.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from panelcast.filesystem import Location

FULL = "full"

Sources = Mapping[str, str]

_COMMIT_MARKER = "_FINISHED"
_METADATA_FILE = "_NOTES.json"
_VERSION_NAME_PATTERN = re.compile(r"(\d{6,})-([a-z]+)")


def _list_versions_by_number(output: Location) -> dict[int, Location]:
    matches = (
        (_VERSION_NAME_PATTERN.fullmatch(child.name), child)
        for child in output.children()
    )
    return {int(match[1]): child for match, child in matches if match}


def _iter_committed_versions(output: Location) -> Iterator[Location]:
    newest_first = sorted(_list_versions_by_number(output).items(), reverse=True)
    return (
        version for _, version in newest_first if (version / _COMMIT_MARKER).exists()
    )


@contextmanager
def new_version(
    output: Location, kind: str = FULL, **notes: object
) -> Iterator[Location]:
    """Yield the next version's folder for writing, and commit it on success.

    ``notes`` are serialized as JSON metadata on exit, so in-place updates are included. Their
    optional ``needs`` entry names all versions still in use, for an output whose live versions
    are not determined by its last ``full`` version.
    """
    version = (
        output / f"{max(_list_versions_by_number(output), default=0) + 1:06d}-{kind}"
    )
    yield version
    if notes:
        (version / _METADATA_FILE).create(json.dumps(notes))
    (version / _COMMIT_MARKER).create()


def write_metadata(output: Location, **notes: object) -> None:
    """Commit a metadata-only version."""
    with new_version(output, **notes):
        pass


def read_current_metadata(output: Location) -> dict:
    """Return the latest committed version's metadata, or an empty dict if there is none."""
    version = next(_iter_committed_versions(output), None)
    has_metadata = version is not None and (version / _METADATA_FILE).exists()
    return json.loads((version / _METADATA_FILE).read_text()) if has_metadata else {}


def is_made_from(output: Location, sources: Sources) -> bool:
    """Return whether a committed version exists and the latest records all of ``sources``."""
    recorded_sources = read_current_metadata(output).get("sources")
    return recorded_sources is not None and sources.items() <= recorded_sources.items()


def list_live_versions(output: Location) -> list[Location]:
    """List the committed versions still in use.

    Unless the ``needs`` metadata names them, they start at the last ``full`` version, which
    supersedes all earlier ones.
    """
    if required_versions := read_current_metadata(output).get("needs"):
        return [output / name for name in required_versions]
    live_versions = []
    for version in _iter_committed_versions(output):
        live_versions.append(version)
        if version.name.endswith(FULL):
            break
    return live_versions[::-1]


def get_current_version(output: Location) -> Location:
    """Return the latest committed version."""
    for version in _iter_committed_versions(output):
        return version
    raise FileNotFoundError(f"{output.path} holds no finished output.")


def find_obsolete_versions(folder: Location) -> Iterator[Location]:
    """Recursively yield the superseded or abandoned versions under ``folder``.

    No job will read them again, so they are safe to delete. In-progress writes are excluded.
    """
    versions = [
        version for _, version in sorted(_list_versions_by_number(folder).items())
    ]
    if live_versions := list_live_versions(folder):
        yield from (
            v
            for v in versions[: versions.index(live_versions[-1])]
            if v not in live_versions
        )
    elif not versions:
        for child in folder.children(folders_only=True):
            yield from find_obsolete_versions(child)
