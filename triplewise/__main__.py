"""The release build as a program: ``python -m triplewise -d /data/rdf -r 2025-05``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from triplewise import vocab
from triplewise.operators.lookup import HttpService
from triplewise.plans.dump_folder import build_from_dump_folder

log = logging.getLogger("triplewise")


def main(arguments: Sequence[str] | None = None, service=None) -> int:
    """Build a release from a root folder of dumps; returns 0, or 1 after a failure, which leaves published graphs alone.

    Classes come from the live web service unless another ``service`` is given.
    """
    parser = argparse.ArgumentParser(prog="triplewise", description="Classify the compounds that the literature discusses.")
    parser.add_argument("-d", "--root", default=vocab.LINKS_DATASET.split("/forum")[0],
                        help="root folder, which holds forum/ and pubchem/ (default: %(default)s)")
    parser.add_argument("-r", "--release", help="links release (default: the newest)")
    try:
        options = parser.parse_args(arguments)
    except SystemExit as stop:  # unknown options, or a call for help
        return 1 if stop.code else 0
    spark = SparkSession.builder.appName(vocab.JOB_NAME).getOrCreate()
    try:
        build = build_from_dump_folder(spark, options.root, service or HttpService(), options.release)
    except (LookupError, ValueError, OSError, PySparkException) as error:
        log.error("no release built: %s", error)
        return 1
    log.info("built %s from keys %s: %s", build.release, build.key_release, build.output_dir)
    return 0


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    sys.exit(main())
