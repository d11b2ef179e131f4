"""Landing directories where collectors write socket messages, unioned into a single feed.

A source is specified as `<path>`, or as `<venue>=<path>` to read only that venue's messages. A source without a venue
reads the messages of every venue that has no source of its own for the same path.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.sources.raw import get_raw_path, read_parquet, stream_parquet
from tidebook.sources.schemas import FEED_MESSAGES


class FeedSource(NamedTuple):
    """A landing directory and venue filter. An empty `venue` matches all venues without their own source there."""

    location: str
    venue: str


def resolve_sources(data_dir: str, specs: Sequence[str] | None) -> list[FeedSource]:
    """Parse source specs and sort them so that input order does not matter. Defaults to just the raw table."""
    if specs is None:
        return [FeedSource(get_raw_path(data_dir, "feed_messages"), "")]
    parsed = (re.fullmatch(r"(?:([\w-]+)=)?(.+?)/*", spec).groups("") for spec in specs)
    sources = sorted(FeedSource(location, venue) for venue, location in parsed)
    if not sources or len(set(sources)) < len(sources):
        raise ValueError(
            f"A feed needs at least one source, and none twice: {list(specs)}"
        )
    return sources


def build_venue_sources(data_dir: str, venues: Sequence[str]) -> list[str]:
    """Return source specs for the raw table: one per venue, plus a catch-all for any other venue."""
    location = get_raw_path(data_dir, "feed_messages")
    return [*(f"{venue}={location}" for venue in venues), location]


def read_sources(spark: SparkSession, sources: Sequence[FeedSource]) -> DataFrame:
    """Read the landed messages from all sources as a batch DataFrame."""
    return _union_sources(
        sources, lambda location: read_parquet(spark, location, FEED_MESSAGES)
    )


def stream_sources(
    spark: SparkSession,
    sources: Sequence[FeedSource],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream all sources. Each has its own checkpoint offset, so an idle or lagging source does not block others."""
    return _union_sources(
        sources,
        lambda location: stream_parquet(
            spark, location, FEED_MESSAGES, files_per_batch
        ),
    )


def _union_sources(
    sources: Sequence[FeedSource], read_path: Callable[[str], DataFrame]
) -> DataFrame:
    def read_source(source: FeedSource) -> DataFrame:
        explicit_venues = [
            other.venue
            for other in sources
            if other.venue and other.location == source.location
        ]
        venue = F.col("venue")
        return read_path(source.location).filter(
            venue == source.venue if source.venue else ~venue.isin(explicit_venues)
        )

    return reduce(lambda acc, df: acc.unionByName(df), map(read_source, sources))
