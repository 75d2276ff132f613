"""Shared storage access from Python, for file formats that Spark cannot write."""

import re

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or absolute path to a filesystem and a path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
