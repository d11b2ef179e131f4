"""Default values for job parameters."""

from datetime import datetime, timezone

# Reporting time for library calls, fixed for reproducibility. The CLI defaults to the current time instead.
AS_OF = datetime(2022, 9, 8, 12, tzinfo=timezone.utc)

# Order sizes, in quote currency, at which order books are priced.
ORDER_SIZES = (1_000, 10_000, 25_000, 50_000, 100_000)

# The exchange's own venues, and the sort order of all venues in reports.
HOME_PERPS = "home_perps"
HOME_SPOT = "home_spot"
HOME_VENUES = (HOME_PERPS, HOME_SPOT)
VENUE_ORDER = (HOME_PERPS, "rival_perps", HOME_SPOT, "rival_spot")

# The production exchange group. The stats and transfers tables also contain rows from test groups.
LIVE_GROUP = "main.1"

# Start date for swap router quotes, and the order sizes for which swap cost is reported.
PROBES_SINCE = datetime(2022, 8, 24, tzinfo=timezone.utc)
PROBE_ORDER_SIZES = (10_000, 25_000, 50_000, 100_000)

# Number of rows per market in a history preview.
PREVIEW_ROWS = 9

# Dust threshold: accounts with total assets below this value, in quote currency, are treated as dust.
MIN_ASSETS = 50.0

# Price shocks, in percent, used to revalue accounts in stress tests.
SHOCKS_PCT = (-50, -30, -20, -10, 0, 10, 20, 30, 50)

# Markout horizons: minutes after a fill at which the maker's PnL is measured.
MARKOUT_MINUTES = (1, 10, 60)
