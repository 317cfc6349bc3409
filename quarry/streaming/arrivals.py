"""Announcing the files that appear in a folder tree, without notifications from the store.

Spark's file streams skip empty and hidden files, so the tree is listed anew in every
round and compared with a manifest of the files already announced.  A round first
commits its new files to the manifest, then writes their notices and messages, each in
a folder of its own.  After a stop in between, the next start writes the last round's
output again from the manifest, so every file is announced exactly once.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import list_files
from quarry.sources.tables import exists
from quarry.sources.topics import as_messages, publish
from quarry.streaming.runner import StreamPaths

NOTICE_SCHEMA = "path string, bucket string, name string, length long"


def _round(folder: str, number: int) -> str:
    return f"{folder}/batch-{number:012d}"


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/_SUCCESS")


class FolderWatch:
    """Announces new files below ``folder``: notices under ``paths.output``, names as messages of ``topic``.

    ``paths.checkpoint`` keeps the manifest.  The first folder level is the bucket and
    the rest of a path the name; files outside any bucket have an empty one.  With a
    broker, the messages of the last round before a crash may be sent twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: StreamPaths,
        topic: str = "file-arrivals",
        transport: str = "files",
        topic_location: str | None = None,
        bootstrap_servers: str | None = None,
        mount: str = "/data",
    ):
        self.spark, self.folder, self.paths, self.topic, self.mount = spark, folder, paths, topic, mount.rstrip("/")
        self.transport, self.topic_location, self.bootstrap_servers = transport, topic_location, bootstrap_servers
        self.rounds = 0
        while _is_complete(spark, _round(paths.checkpoint, self.rounds)):
            self.rounds += 1
        if self.rounds and not _is_complete(spark, _round(paths.output, self.rounds - 1)):
            self._announce(self.rounds - 1)

    def _announced(self) -> DataFrame:
        if not self.rounds:
            return self.spark.createDataFrame([], NOTICE_SCHEMA)
        folders = [_round(self.paths.checkpoint, i) for i in range(self.rounds)]
        return self.spark.read.schema(NOTICE_SCHEMA).parquet(*folders)

    def _announce(self, number: int) -> None:
        notices = self.spark.read.schema(NOTICE_SCHEMA).parquet(_round(self.paths.checkpoint, number))
        messages = as_messages(notices, "name", self.topic)
        if self.transport == "files":
            publish(messages, location=_round(self.topic_location, number), mode="overwrite", batch_id=number)
        else:
            publish(messages, transport=self.transport, bootstrap_servers=self.bootstrap_servers)
        notices.write.mode("overwrite").parquet(_round(self.paths.output, number))

    def look(self) -> int:
        """Announce what has appeared since the last look; the number of files."""
        listed = list_files(self.spark, self.folder, include_hidden=True)
        new = listed.join(self._announced().select(F.col("path").substr(len(self.mount) + 1, 1 << 30).alias("path")), "path", "left_anti")
        bucket, name = (F.regexp_extract("path", r"(?s)^/(?:([^/]*)/)?(.*)$", i) for i in (1, 2))
        path = F.concat(F.lit(self.mount), "path").alias("path")
        manifest = _round(self.paths.checkpoint, self.rounds)
        new.select(path, bucket.alias("bucket"), name.alias("name"), "length").write.mode("overwrite").parquet(manifest)
        found = self.spark.read.schema(NOTICE_SCHEMA).parquet(manifest).count()
        if found:  # else the next look writes this round again
            self.rounds += 1
            self._announce(self.rounds - 1)
        return found

    def run(self, seconds: float) -> None:
        """Look again and again, at most every so many ``seconds``."""
        while True:
            started = time.monotonic()
            self.look()
            time.sleep(max(0.0, seconds - (time.monotonic() - started)))
