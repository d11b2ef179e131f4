"""Historical liquidity jobs: per-minute order book samples and swap router costs.

If `index` (the output of `stream_book_index`) is set, replay starts from the book snapshots stored for the first hour
of the requested time range. Otherwise each book is replayed from its first message.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import HOME_VENUES, ORDER_SIZES, PROBE_ORDER_SIZES, PROBES_SINCE
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import in_time_range
from tidebook.models import anomalies
from tidebook.operators import archive, liquidity, probes, quotes
from tidebook.operators.books import BOOK_KEY
from tidebook.operators.distributions import compute_percentiles
from tidebook.operators.samples import Measure, sample_feed
from tidebook.plans.scans import spread
from tidebook.plans.staging import materialize
from tidebook.sources.periods import read_day_partitions
from tidebook.sources.raw import read_feed, read_raw
from tidebook.sources.tables import Table
from tidebook.streaming.books import DEPTH, QUOTES
from tidebook.streaming.index import BookIndex


def _load_samples(
    spark: SparkSession,
    data_dir: str,
    measure: Measure | None,
    venues: Sequence[str] | None,
    symbols: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    index: str | None = None,
) -> DataFrame:
    raw_df = read_feed(spark, data_dir, venues)
    if index:
        return BookIndex(spark, index).sample_period(
            raw_df, start, end, measure, venues, symbols
        )
    return sample_feed(raw_df, measure, symbols).filter(in_time_range("ts", start, end))


def _sample_top_of_book(
    spark: SparkSession, data_dir: str, venues: Sequence[str] | None
) -> DataFrame:
    return _load_samples(spark, data_dir, quotes.top_of_book, venues)


def _sample_quotes(
    spark: SparkSession, data_dir: str, sizes: Sequence[int]
) -> DataFrame:
    return _load_samples(
        spark, data_dir, partial(quotes.quote_ladder, sizes=sizes), None
    )


def _filter_stored_samples(
    table: Table,
    venues: Sequence[str],
    symbols: Sequence[str] | None,
    start: datetime | None,
    end: datetime | None,
) -> DataFrame:
    """Read a sampler output table, filtered by venue, symbol and time range."""
    condition = (
        optional_isin("venue", venues)
        & optional_isin("symbol", symbols)
        & in_time_range("ts", start, end)
    )
    return read_day_partitions(table.required(), start, end).filter(condition)


def sampled_books(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] | None = None,
    symbols: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    index: str | None = None,
) -> DataFrame:
    """Reconstruct a full snapshot of each book at every per-minute sample."""
    return _load_samples(
        spark, data_dir, None, venues, symbols, start, end, index
    ).drop("minute")


def depth_history(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] = HOME_VENUES,
    symbols: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    published: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Return the per-minute resting notional on each side of each book, for the home venues by default.

    If `published` is set, read the output of `stream_liquidity_sampler` instead of replaying the feed.
    """
    if published:
        samples = _filter_stored_samples(
            Table.within(spark, published, DEPTH), venues, symbols, start, end
        )
    else:
        samples = _load_samples(
            spark, data_dir, quotes.top_of_book, venues, symbols, start, end, index
        )
    return samples.select(*BOOK_KEY, "ts", "bids", "asks")


def spread_history(
    spark: SparkSession,
    data_dir: str,
    venues: Sequence[str] = HOME_VENUES,
    sizes: Sequence[int] = ORDER_SIZES,
    symbols: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    published: str | None = None,
    index: str | None = None,
) -> DataFrame:
    """Return the per-minute spread for each book and order size, for the home venues by default.

    If `published` is set, read the output of `stream_liquidity_sampler`, which contains only the sizes it sampled.
    """
    if published:
        stored_quotes = _filter_stored_samples(
            Table.within(spark, published, QUOTES), venues, symbols, start, end
        )
        samples = stored_quotes.filter(optional_isin("order_size", sizes))
    else:
        ladder_fn = partial(quotes.quote_ladder, sizes=sizes)
        samples = _load_samples(
            spark, data_dir, ladder_fn, venues, symbols, start, end, index
        )
    return quotes.with_spread(samples).select(
        *BOOK_KEY, "ts", "order_size", "spread_pct"
    )


def cheapest_venue_by_minute(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Find the book with the tightest spread for each asset, order size and minute."""
    return liquidity.find_cheapest_venue(
        quotes.with_spread(_sample_quotes(spark, data_dir, sizes))
    )


def perp_spot_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute premium of each home-venue perpetual over its spot market."""
    return liquidity.compute_perp_spot_basis(
        materialize(
            _sample_top_of_book(spark, data_dir, HOME_VENUES).select(
                *BOOK_KEY, "minute", "mid"
            )
        )
    )


def effective_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the effective spread paid by takers, comparing each live trade with its book's last sampled mid price."""
    trades = materialize(
        archive.extract_live_trades(spread(read_feed(spark, data_dir), "seq"))
    )
    trading_venues = [venue for (venue,) in trades.select("venue").distinct().collect()]
    return liquidity.compute_effective_spread(
        trades, _sample_top_of_book(spark, data_dir, trading_venues)
    )


def approx_spread_percentiles(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Compute approximate spread percentiles per book and order size over the full history."""
    spreads = quotes.with_spread(_sample_quotes(spark, data_dir, sizes))
    return compute_percentiles(
        spreads, [*BOOK_KEY, "order_size"], "spread_pct", count="priced"
    )


def price_impact_fit(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = ORDER_SIZES
) -> DataFrame:
    """Fit a power law of spread against order size for each book, to estimate spreads for unsampled sizes."""
    spreads = sample_feed(
        read_feed(spark, data_dir), partial(quotes.exact_spreads, sizes=sizes)
    )
    return liquidity.fit_price_impact(spreads)


def liquidity_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = anomalies.ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each sampled minute and flag abnormally low depth or wide spreads for that book, with a reason."""
    return anomalies.detect_liquidity_anomalies(
        _sample_top_of_book(spark, data_dir, None), threshold
    )


def swap_quotes(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PROBES_SINCE,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """List the swap router's quoted prices by asset, order size and poll."""
    quote_log = spread(read_raw(spark, data_dir, "quote_log"), "response")
    return probes.parse_quote_probes(quote_log, since).filter(
        optional_isin("symbol", symbols)
    )


def cost_of_trade(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PROBES_SINCE,
    sizes: Sequence[int] = PROBE_ORDER_SIZES,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the swap router's cost for each order size relative to its best price in the same poll."""
    return probes.cost_of_trade(
        materialize(swap_quotes(spark, data_dir, since, symbols)), sizes
    )
