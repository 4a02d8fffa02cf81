"""Files that tasks read and write themselves, on any storage that Spark names by a URI."""

from __future__ import annotations

import re

from pyarrow.fs import FileSystem


def file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system of a URI and the path on it. ``s3a:`` and ``s3n:``, Spark's names for S3, are ``s3:`` here."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
