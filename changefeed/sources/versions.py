"""Tables that are rewritten as a whole while others read them.

A set of tables lives in numbered version folders, ``<root>/v00000001`` and so
on.  A new version is written beside the others and appears under its number by
one rename, so readers see either the old tables or all of the new ones, and a
failed rewrite changes nothing.  Old versions stay for readers that have
opened them; the storage's retention removes them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from changefeed.session import delete_own, list_folders, path_exists, rename


def newest_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version, or None before the first one."""
    names = [f.rsplit("/", 1)[-1] for f in list_folders(spark, root)] if path_exists(spark, root) else []
    numbers = [n for n in names if re.fullmatch(r"v\d{8}", n)]
    return f"{root.rstrip('/')}/{max(numbers)}" if numbers else None


def publish_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Calls ``write`` with a fresh folder and publishes what it wrote there as the next version.

    If ``write`` fails its folder is removed and the newest version stays as it
    was.  One writer at a time may publish to a root.
    """
    newest = newest_version(spark, root)
    number = int(newest[-8:]) + 1 if newest else 1
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    target = f"{root.rstrip('/')}/v{number:08d}"
    try:
        write(staging)
        if path_exists(spark, target):
            raise FileExistsError(target)
        rename(spark, staging, target)
    except BaseException:
        if path_exists(spark, staging):
            delete_own(spark, staging)
        raise
    return target
