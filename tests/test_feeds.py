"""Tests for parsing raw feed messages. All payloads, including the deliberately malformed ones, are synthetic."""

import json
import random
import re
from decimal import Decimal

import pytest

from tests.builders import START_TIME, at, feed, flat, nested, order
from tests.support import assert_rows_equal, collect_sorted_rows, utc
from tidebook.jobs import archive, books
from tidebook.operators.archive import with_archive_status
from tidebook.sources.raw import read_feed
from tidebook.streaming.archives import stream_normalize_feeds
from tidebook.streaming.deltas import DeltaLog

UPDATE_MESSAGE = '{"type":"l2update","market":"M","timestamp":"2022-09-07T10:00:00.000Z","bids":[["1","2"]],"asks":[]}'


def to_json_with_duplicate_key(message: dict) -> str:
    return json.dumps(message).replace("{", '{"x": 1, "x": 2, ')


def trade(trade_id: str, **fields) -> dict:
    return order("trade", orderId=None, account=None, id=trade_id, **fields)


def test_flat_and_nested_formats_normalize_to_same_message(lake):
    levels = {"bids": [(99.5, 4), (99.5, 0)], "asks": []}
    lake.land(
        "feed_messages",
        feed(
            [flat(1.25, **levels, snapshot=True), nested(1.25, **levels, snapshot=True)]
        ),
    )
    expected = (
        "home_perps",
        "A-PERP",
        True,
        [(Decimal("99.5"), 4), (Decimal("99.5"), 0)],
        [],
        at(1.25),
        START_TIME,
    )
    assert lake.run(books.normalize_l2_feeds) == [(1, *expected), (2, *expected)]


def test_numbers_and_timestamps_preserve_precision(lake):
    levels = '[[9999999999.99999999, 999999999999.999999], ["7.69e-05", 1E+3]]'
    body = f'{{"time": 1662573780.180623, "bids": {levels}, "asks": []}}'
    lake.land(
        "feed_messages", feed([f'{{"type": "update", "market": "M", "data": {body}}}'])
    )
    bids = [
        (Decimal("9999999999.99999999"), Decimal("999999999999.999999")),
        (Decimal("0.0000769"), 1000),
    ]
    assert lake.run(books.normalize_l2_feeds, "bids", "ts") == [
        (bids, utc("2022-09-07 18:03:00.180623"))
    ]


def test_equivalent_payloads_parse_identically(lake):
    variants = [
        f" \n{UPDATE_MESSAGE}\n",
        UPDATE_MESSAGE.replace("l2update", "l2\\u0075pdate").replace(
            '"M"', '"\\u004d"'
        ),
        UPDATE_MESSAGE.replace("10:00:00.000Z", "12:00:00+02:00"),
        UPDATE_MESSAGE.replace(
            "{", '{"data": "unrelated", "note": "1,5", "request": {"type": "pong"}, ', 1
        ),
    ]
    lake.land("feed_messages", feed(variants, channel="trades"))
    assert lake.run(books.normalize_l2_feeds, "symbol", "bids", "ts") == [
        ("M", [(1, 2)], START_TIME)
    ] * len(variants)


def test_extra_fields_do_not_drop_messages_in_batch_or_streaming(lake):
    extra_fields = [
        '"tags":["1,2"]',
        '"sigs":["3e1234ab"]',
        '"note":"a, 5e2022"',
        '"x":1,"x":2',
        '"huge":[1e99999999]',
    ]
    extra_fields += [
        r'"quoted":"\"7\\"',
        '"data":[1,{"a":2}]',
        '"data":{"bids":[1,[2]],"time":{}}',
    ]
    payloads = [UPDATE_MESSAGE.replace("{", f"{{{field},") for field in extra_fields]
    level_variants = ("[0.0001e4,2.000000000000]", f"[1{'0' * 120}e-120,2]")
    payloads += [UPDATE_MESSAGE.replace('["1","2"]', level) for level in level_variants]
    lake.land(
        "feed_messages", feed([*payloads, UPDATE_MESSAGE.replace('"2"', "0e100")])
    )
    for job in (books.normalize_l2_feeds, stream_normalize_feeds):
        assert [bids for _, bids in lake.run(job, "seq", "bids")] == [[(1, 2)]] * len(
            payloads
        ) + [[(1, 0)]]


def test_orders_preserve_precision_and_are_validated_like_book_levels(lake):
    long_id = "340282366920938463463374607431768211455"
    unquoted_order = json.dumps(order(orderId=int(long_id), price="bare")).replace(
        '"bare"', "1.23456789012345678e9"
    )
    snapshot = to_json_with_duplicate_key(
        order("l3snapshot", bids=["bare"], asks=[])
    ).replace('"bare"', unquoted_order)
    invalid_orders = [
        order(price=-5),
        order(size=-1),
        order(price=0),
        order(price="1.123456789"),
        order(orderId=True),
    ]
    lake.land(
        "feed_messages",
        feed(
            [unquoted_order, snapshot, order(size=0), *invalid_orders], channel="level3"
        ),
    )
    assert lake.run(
        archive.order_deltas_from_archive, "seq", "order_id", "price", "amount"
    ) == [
        (1, long_id, Decimal("1234567890.12345678"), 2),
        (2, long_id, Decimal("1234567890.12345678"), 2),
        (3, "7", 1.5, 0),
    ]


def test_malformed_messages_are_dropped_entirely(lake):
    not_objects = [
        "",
        "null",
        "[]",
        f"[{UPDATE_MESSAGE}]",
        f"{UPDATE_MESSAGE} x",
        UPDATE_MESSAGE * 2,
        UPDATE_MESSAGE + "}",
        UPDATE_MESSAGE.replace('"', "'"),
    ]
    truncated = [UPDATE_MESSAGE[:length] for length in range(1, len(UPDATE_MESSAGE))]
    entries = [
        '["1"]',
        '["1","2","3"]',
        '["n/a","2"]',
        '["1",null]',
        "[true,2]",
        '["1,5","2"]',
    ]
    entries += [
        '["","2"]',
        '["NaN",1]',
        "[1,-2]",
        "[0,2]",
        "[1e10,2]",
        "7",
        "null",
        '{"price":1}',
    ]
    entries += [
        '[",5","2"]',
        "[1e99999999,2]",
        '[1,"1e-99999999"]',
        "[" * 5000 + "]" * 5000,
    ]
    entries += [
        "[1.123456789,2]",
        "[1,4e-7]",
        "[01,2]",
        "[1.,2]",
        '["1e","2"]',
        '[".","2"]',
    ]
    not_objects += [UPDATE_MESSAGE + ',"more":{}', UPDATE_MESSAGE.replace("{", "{1:2,")]
    bad_entries = [
        UPDATE_MESSAGE.replace('"asks":[]', f'"asks":[[3,4],{entry}]')
        for entry in entries
    ]
    bad_fields = [
        UPDATE_MESSAGE.replace(old, new)
        for old, new in [
            ('"M"', "5"),
            ('"market":"M",', ""),
            ("l2update", "L2update"),
            ("2022-09-07T10:00:00.000Z", "now"),
            ("09-07", "02-30"),
            (',"asks":[]', ""),
            ('"asks":[]', '"asks":{}'),
            ("l2update", "update"),
        ]
    ]
    lake.land(
        "feed_messages",
        feed([UPDATE_MESSAGE, *not_objects, *truncated, *bad_entries, *bad_fields]),
    )
    assert lake.run(books.normalize_l2_feeds, "seq") == [(1,)]


def plain_levels(payload: str) -> list | None:
    """Parse a payload's bids with Python's JSON parser as a reference, returning None if they are malformed."""

    def parse_decimal(text, scale: int) -> Decimal:
        if not re.fullmatch(r"[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", text):
            raise ValueError(text)
        if not 0 <= (value := Decimal(text)) < 10 ** (18 - scale) or value != round(
            value, scale
        ):
            raise ValueError(text)
        return value

    try:
        bids = json.loads(payload, parse_float=str, parse_int=str)["bids"]
        if not all(isinstance(value, list) for value in (bids, *bids)):
            return None
        levels = [
            (parse_decimal(price, 8), parse_decimal(size, 6)) for price, size in bids
        ]
    except (ArithmeticError, TypeError, ValueError):
        return None
    return levels if all(price for price, _ in levels) else None


@pytest.mark.parametrize(
    "levels",
    [
        '[["12.5",3e-2], [1.25E+3,"0.000100"]],"note":["a\\"1",-7]',
        '[["1234567890.12345678",0.000001],[1, "123456789012"]],"slot":7',
    ],
)
def test_fuzzed_levels_match_reference_parser(lake, levels):
    rng, payloads = random.Random(0), []
    for _ in range(5000):
        chars = list(levels)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(
                ["", *'0001199.eE+-",[] \\']
            )
        payloads.append(UPDATE_MESSAGE.replace('[["1","2"]]', "".join(chars)))
    lake.land("feed_messages", feed(payloads, first_seq=0))
    expected = [
        (seq, levels)
        for seq, levels in enumerate(map(plain_levels, payloads))
        if levels is not None
    ]
    assert len(expected) > 300
    assert_rows_equal(lake.run(books.normalize_l2_feeds, "seq", "bids"), expected)


def test_level_log_numbers_positions_across_both_sides_and_keeps_empty_messages(lake):
    lake.land(
        "feed_messages",
        feed([flat(0, [(2, 1), (1, 0)], [(3, 5)]), flat(0, snapshot=True)]),
    )
    assert lake.run(books.l2_level_log, "seq", "pos", "side", "price", "size") == [
        (1, 0, "bids", 2, 1),
        (1, 1, "bids", 1, 0),
        (1, 2, "asks", 3, 5),
        (2, 0, None, None, None),
    ]


def test_archive_keeps_known_types_without_validation_and_marks_others_skipped(
    spark, lake
):
    payloads = [
        order(price="n/a"),
        to_json_with_duplicate_key(order("fill")),
        order("Open"),
        order(market=5),
    ]
    payloads += [{"request": order()}, '{"type":"open"']
    lake.land(
        "feed_messages", feed(payloads, channel="level3") + feed([order()], first_seq=9)
    )
    messages_df = with_archive_status(read_feed(spark, lake.folder), "level3")
    archived_df = messages_df.filter("status = 'archived'")
    skipped_df = messages_df.filter("status = 'skipped'")
    assert collect_sorted_rows(archived_df.select("seq", "market")) == [
        (1, "M/Q"),
        (2, "M/Q"),
    ]
    assert collect_sorted_rows(skipped_df.select("seq", "type")) == [
        (3, "Open"),
        (4, "open"),
        (5, None),
        (6, None),
    ]


def test_order_deltas_parse_valid_messages_and_quarantine_malformed_ones(
    spark, lake, tmp_path
):
    valid = [
        order(orderId=123456789012345678901234567890, account=None),
        order("done", side="sell", price="n/a", size=None),
        order("l3snapshot", bids=[order()], asks=[order(orderId="8", side="sell")]),
        order("l3snapshot", market="", bids=[], asks=[]),
        order("fill"),
    ]
    malformed = [
        order(side="hold"),
        order("l3snapshot", bids=[order(), order(size="n/a")], asks=[]),
        order("l3snapshot", bids=[]),
        order(timestamp="pending"),
        order(market=None),
        '{"type":"open"',
    ]
    lake.land("feed_messages", feed(valid + malformed, channel="level3"))
    columns = (
        "seq",
        "pos",
        "symbol",
        "is_snapshot",
        "side",
        "order_id",
        "account",
        "price",
        "amount",
    )
    assert lake.run(
        archive.order_deltas_from_archive, *columns, output=str(tmp_path)
    ) == [
        (1, 0, "M/Q", False, "bids", "123456789012345678901234567890", None, 1.5, 2),
        (2, 0, "M/Q", False, "asks", "7", "acc", 0, 0),
        (3, 0, "M/Q", True, "bids", "7", "acc", 1.5, 2),
        (3, 1, "M/Q", True, "asks", "8", "acc", 1.5, 2),
        (4, 0, "", True, None, None, None, None, None),
    ]
    assert any(tmp_path.glob("deltas/_data/*/day=2022-09-07/symbol=M%2FQ"))
    assert collect_sorted_rows(
        DeltaLog(spark, str(tmp_path)).malformed().select("seq", "problem")
    ) == [
        (6, "unreadable order"),
        (7, "unreadable order"),
        (8, "missing list"),
        (9, "unreadable timestamp"),
        (10, "no market"),
        (11, "no type"),
    ]


def test_trade_tape_deduplicates_to_first_valid_occurrence(lake):
    recent_trades = [
        trade("1", price="9"),
        5,
        trade("2", size=None),
        trade("2", price="3"),
    ]
    recent_trades += [
        trade("2"),
        trade("3", market=None),
        trade("4", price="1e2147483647"),
    ]
    payloads = [
        trade("1", price="n/a"),
        trade("1"),
        to_json_with_duplicate_key({"type": "recent_trades", "trades": recent_trades}),
    ]
    payloads += [trade("01")]
    lake.land("feed_messages", feed(payloads, channel="trades"))
    assert lake.run(
        archive.trade_tape_from_archive, "trade_id", "price", "sightings", "recovered"
    ) == [
        ("01", 1.5, 1, False),
        ("1", 1.5, 2, False),
        ("2", 3, 2, True),
    ]


def test_feed_health_counts_gaps_across_minutes_and_hours(lake):
    arrivals = [(0, flat(0, snapshot=True)), (10, ""), (10, ""), (200, '{"type":5}')]
    arrivals += [(7300, UPDATE_MESSAGE), (7301, UPDATE_MESSAGE + " ")]
    rows = [
        feed([payload], seq, received_at=at(seconds))[0]
        for seq, (seconds, payload) in enumerate(arrivals)
    ]
    lake.land(
        "feed_messages",
        rows
        + feed([UPDATE_MESSAGE], 10, topic="lone")
        + feed([UPDATE_MESSAGE] * 2, 20, topic="tied"),
    )
    assert_rows_equal(
        lake.run(archive.feed_health),
        [
            ("topic", START_TIME, 4, 3, 1, 1, 190_000_000),
            ("topic", at(7200), 2, 0, 0, 0, 7_100_000_000),
            ("lone", START_TIME, 1, 0, 0, 0, None),
            ("tied", START_TIME, 2, 0, 1, 0, 0),
        ],
    )
