"""Write the collector's responses to the landing area."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, md5, when

from smogmill.functions import documents
from smogmill.operators import ingest
from smogmill.operators.joins import broadcast_if_small
from smogmill.sources import landing
from smogmill.sources.scratch import cached, checkpoint_rows

log = logging.getLogger(__name__)


class LandingError(RuntimeError):
    """Raised when written files cannot be read back."""


def land_polls(polls: DataFrame, landing_root: str) -> DataFrame:
    """Write each successful poll as one gzip file, read the files back, and return a manifest.

    The manifest has one row per file: file_name, fetch_date, poll_id and n_records. Existing files
    are never overwritten; if one contains a different response, its poll_id is null.

    Raises:
        LandingError: if a file is missing or unreadable after the write.
    """
    with cached(ingest.prepare_landing_files(polls)) as prepared:
        n_written = landing.write_files(prepared, landing_root)
        expected = checkpoint_rows(
            prepared.withColumn("sent_md5", md5("body")).drop("body")
        )

    names = broadcast_if_small(expected.select("file_name"))
    landed = landing.list_files(polls.sparkSession, landing_root).join(
        names, "file_name", "semi"
    )
    actual = landing.with_body(landed).select(
        "file_name",
        md5("body").alias("arrived_md5"),
        documents.count_records(col("body")).alias("n_records"),
    )
    manifest = checkpoint_rows(expected.join(actual, "file_name", "left"))

    missing = manifest.where(isnull("arrived_md5"))
    n_missing, first_missing = missing.agg(count("*"), F.min("file_name")).first()
    if n_missing:
        raise LandingError(
            f"{n_missing} files did not arrive in {landing_root}, first {first_missing}"
        )
    log.info("landed %d new files in %s", n_written, landing_root)
    if n_rejected := polls.count() - expected.count():
        log.warning(
            "%d polls were rejected: failed, malformed or in a taken second", n_rejected
        )

    poll_id = when(col("arrived_md5") == col("sent_md5"), col("poll_id")).alias(
        "poll_id"
    )
    return manifest.select("file_name", "fetch_date", poll_id, "n_records")
