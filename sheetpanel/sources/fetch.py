"""Fetch workbooks from the web or from an archive of earlier downloads.

Given rows with a `url`, a fetcher's `served` method returns the available ones with their `version`.
Its `waves` method then yields any subset of those rows in batches, with their `content` or fetch `error`.
"""

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from sheetpanel.keys import DOWNLOAD_ORDER
from sheetpanel.session import materialize

TOO_MANY_REQUESTS = 429


@dataclass(frozen=True)
class ArchiveFetcher:
    """Serves each URL from its latest download in `workbooks`, without network access."""

    workbooks: DataFrame

    def served(self, urls: DataFrame) -> DataFrame:
        """Return the URLs found in the archive, versioned by latest download, without reading file content."""
        version = concat_ws("/", *DOWNLOAD_ORDER)
        return urls.join(
            get_latest_downloads(self.workbooks)
            .withColumn("version", version)
            .drop("fetched_at"),
            "url",
        )

    def waves(self, available: DataFrame) -> Iterator[DataFrame]:
        """Yield all files as one batch, scanning the archive once."""
        files = self.workbooks.select("source_id", "content").join(
            available, "source_id"
        )
        yield files.drop("source_id").withColumn("error", lit(None).cast("string"))


@dataclass(frozen=True)
class WebFetcher:
    """Downloads on the executors, with at most `connections` concurrent requests to avoid overloading servers.

    URLs come from input data, so `file:` URLs, which could read an executor's disk, require `allow_files`.
    """

    connections: int = 8
    attempts: int = 3
    timeout: float = 60
    wave_size: int = 10_000
    allow_files: bool = False

    def served(self, urls: DataFrame) -> DataFrame:
        """Return all URLs with an empty version, since nothing is known about a file until it is fetched."""
        return urls.withColumn("version", lit(""))

    def waves(self, available: DataFrame) -> Iterator[DataFrame]:
        """Yield downloads in batches of approximately `wave_size` files."""
        available = materialize(available)
        schema = StructType(
            available.schema.fields
            + StructType.fromDDL("content binary, error string").fields
        )
        num_batches = max(math.ceil(available.count() / self.wave_size), 1)
        for batch_id in range(num_batches):
            batch = available.filter(
                pmod(xxhash64("url"), lit(num_batches)) == batch_id
            ).repartition(self.connections, "url")
            yield batch.mapInArrow(self._download_all, schema)

    def _download_all(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                content, error = self.download(url)
                row = batch.take([index]).append_column(
                    "content", pa.array([content], pa.binary())
                )
                yield row.append_column("error", pa.array([error], pa.string()))

    def download(self, url: str) -> tuple[bytes | None, str | None]:
        """Download a URL and return `(content, error)`. HTTP errors below 500, except 429, are not retried."""
        scheme = url.partition(":")[0].lower()
        if scheme not in ("http", "https") and not (
            scheme == "file" and self.allow_files
        ):
            return None, "not a web address"
        last_error = None
        for attempt in range(self.attempts):
            time.sleep(2**attempt - 1)
            try:
                with urlopen(
                    Request(url, headers={"User-Agent": "sheetpanel"}),
                    timeout=self.timeout,
                ) as response:
                    return response.read(), None
            except (OSError, HTTPException, ValueError) as error:
                last_error = f"{type(error).__name__}: {error}"
                if (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != TOO_MANY_REQUESTS
                ):
                    break
        return None, last_error


Fetcher = ArchiveFetcher | WebFetcher


def get_latest_downloads(workbooks: DataFrame) -> DataFrame:
    """Return the `fetched_at` and `source_id` of the latest download for each `url`."""
    return (
        workbooks.groupBy("url")
        .agg(F.max(struct(*DOWNLOAD_ORDER)).alias("newest"))
        .select("url", "newest.*")
    )
