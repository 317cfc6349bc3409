"""Names derived from object paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """The part of a path after its last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path) -> Column:
    """The part of a path before its last ``/`` (empty when there is none)."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def key_from_file_name(path) -> Column:
    """Base name up to its first ``_``; the whole base name, extension kept, without one."""
    return F.substring_index(base_name(path), "_", 1)


def label_after(path, root: str) -> Column:
    """Folder name right after ``root`` when another ``/`` follows it, else ''."""
    root = root.rstrip("/") + "/"
    pattern = "^" + re.escape(root) + "([^/]+)/"
    return F.regexp_extract(_col(path), pattern, 1)


def stored_path(bucket, name, mount: str = "/data") -> Column:
    """Where an object of a bucket is stored: ``<mount>/<bucket>/<name>``."""
    return F.concat(F.lit(mount.rstrip("/") + "/"), _col(bucket), F.lit("/"), _col(name))
