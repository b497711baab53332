"""A release build straight from a root folder of dump files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplewise import vocab
from triplewise.operators.lookup import RetryPolicy
from triplewise.plans import pipeline as P
from triplewise.session import kept_table, path_exists, scratch_path
from triplewise.sources.catalog import MissingReleaseError
from triplewise.sources.lines import read_text_lines

#: The folder that all dataset folders of the vocabulary lie in; a root folder takes its place.
TOP = "/" + vocab.LINKS_DATASET.split("/")[1]


class DumpFolder(P.Tables):
    """The inputs of a build, read from the dataset folders below ``root``, whatever it is called.

    Paths are given as in the vocabulary, with ``TOP`` in place of the root.
    """

    def __init__(self, spark: SparkSession, root: str, release: str | None = None, key_release: str | None = None):
        super().__init__(spark, root.rstrip("/"))
        self.release = P.links_release(self, release)
        self.key_release = P.key_release(self, key_release)

    def _on_disk(self, folder: str) -> str:
        return self.dir + folder.removeprefix(TOP)

    def _named(self, path):
        """``path`` as in the vocabulary; the root may be given with or without its scheme."""
        bare = F.regexp_replace(path, "^[a-z0-9]+:(//[^/]*)?/", "/")
        folder = "/" + self.dir.split("://", 1)[-1].partition("/")[2] if "://" in self.dir else self.dir.removeprefix("file:")
        return F.concat(F.lit(TOP), F.substring(bare, F.lit(len(folder) + 1), F.length(bare)))

    @property
    def release_files(self) -> DataFrame:
        """The files of the datasets whose releases are chosen, listed once a build; their contents are not read."""
        return self.remember("release_files", self._list_files)

    def _list_files(self) -> DataFrame:
        folders = [self._on_disk(d) for d in (vocab.LINKS_DATASET, vocab.VOID_DATASET)]
        for folder in folders:
            if not path_exists(self.spark, folder):
                raise MissingReleaseError(f"no folder {folder}")
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folders)
        files = files.select(self._named(F.col("path")).alias("path"), F.col("length").alias("size_bytes"),
                             F.col("modificationTime").alias("modified"))
        return kept_table(files, scratch_path(self.spark, "listing"))

    def _lines(self, folder: str) -> DataFrame:
        return read_text_lines(self.spark, self._on_disk(folder), self._named)

    @property
    def link_lines(self) -> DataFrame:
        return self._lines(f"{vocab.LINKS_DATASET}/{self.release}")

    @property
    def manifest_lines(self) -> DataFrame:
        return self._lines(f"{vocab.VOID_DATASET}/{self.key_release}")

    @property
    def key_shard_lines(self) -> DataFrame:
        return self._lines(f"{vocab.INCHIKEY_DATASET}/{self.key_release}")


def build_from_dump_folder(spark: SparkSession, root: str, service, release: str | None = None,
                           key_release: str | None = None, policy: RetryPolicy = RetryPolicy(),
                           started_at: dt.datetime | None = None) -> P.ReleaseBuild:
    """Build and publish a release below ``root``, which holds the dataset folders ``forum`` and ``pubchem``.

    Releases not named are the newest by the files' modification time.  A missing links or
    manifest release is an error that names it, before anything is written.
    """
    folder = DumpFolder(spark, root, release, key_release)
    return P.build_release(folder, folder.dir, folder.release, folder.key_release, service, policy, started_at)
