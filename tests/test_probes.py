"""Tests for swap router quotes and the cost of trade derived from them."""

from tests.builders import at, make_quote
from tests.support import assert_rows_equal
from tidebook.jobs import liquidity


def test_swap_quotes_keep_only_successful_responses_with_asset_and_numeric_price(lake):
    valid_quotes = [
        make_quote(0, 1000, "1.5e-5"),
        make_quote(0, 1000, 2, url="https://quotes.example/?routeid=7&id=a b%20"),
    ]
    invalid_quotes = [
        make_quote(0, 1000, price) for price in (None, "NaN", "n/a", True, [1])
    ]
    invalid_quotes += [
        make_quote(0, 1000, 2, status=500),
        make_quote(0, 1000, 2, url="https://quotes.example/?routeid=7"),
    ]
    lake.land("quote_log", [*valid_quotes, *invalid_quotes, make_quote(-1, 1000, 2)])
    assert lake.run(liquidity.swap_quotes, since=at(0)) == [
        ("A", 1000, at(0), 1.5e-5),
        ("a b%20", None, at(0), 2),
    ]


def test_cost_is_relative_to_best_price_across_sizes_in_same_poll(lake):
    same_poll_quotes = [
        make_quote(10, 1000, 10),
        make_quote(10, 10_000, 10.1),
        make_quote(10, 10_000, 10.1),
    ]
    lake.land(
        "quote_log",
        [*same_poll_quotes, make_quote(40, 10_000, 12), make_quote(50, 25_000, 0)],
    )
    assert_rows_equal(
        lake.run(
            liquidity.cost_of_trade, "order_size", "polled_at", "minute", "cost_pct"
        ),
        [
            *[(10_000, at(10), at(0), 100 / 101)] * 2,
            (10_000, at(40), at(0), 0.0),
            (25_000, at(50), at(0), None),
        ],
    )
