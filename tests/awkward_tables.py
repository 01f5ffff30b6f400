"""Test tables covering feed edge cases and data quality issues. All data, including corrupted text, is synthetic."""

import datetime as dt
import itertools
import math

import numpy as np

from fillcurve import schema
from fillcurve.schema import FEATURES, IMBALANCE_COLUMN, PRICE_LABEL, level_columns
from fillcurve.sources.deliveries import LEVEL_HEADERS
from tests.support import (
    BOOK_TYPES,
    at,
    bar,
    make_feature_rows,
    snapshot,
    write_parquet,
)

EDGE_CASE_SYMBOLS = [
    "",
    " AAA",
    "aaa",
    "NA",
    'A,"B"\\',
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "Ünï😀",
    "\0",
]
MALFORMED_MINUTES = [
    "",
    "2/4/2024 8:05\n",
    " 2/4/2024 8:05",
    "2/4/2024  8:05",
    "2/4/24 8:05",
    "30/2/2024 8:05",
    "2/13/2024 8:05",
    "2/4/2024 24:00",
    "2/4/2024 8:60",
    "002/4/2024 8:05",
    "٢/4/2024 8:05",
    "2024-04-02 08:05",
]
MALFORMED_HOURS = [
    "",
    "2024-04-02",
    "2024-4-2 09:00:00",
    "2024-04-02T09:00",
    " 2024-04-02 09:00",
    "2024-04-31 09:00",
]


def _make_quote_times(rng):
    """Yield (symbol, time) pairs covering session gaps, 24-hour trading across a DST transition and a long history."""
    for day in range(12):
        session_start = at("2024-03-25 07:55") + dt.timedelta(days=day)
        for minute in range(130):
            yield from [
                ("AAA", session_start + dt.timedelta(minutes=minute))
            ] * rng.choice([0, 1, 1, 1, 1, 1, 2])
    for minute in np.cumsum(rng.choice([1, 4, 5, 5, 10, 15, 70], 1100)).tolist():
        yield "NIGHT", at("2024-03-22 23:00") + dt.timedelta(minutes=minute)
    yield from [("NIGHT", at("2024-03-31 01:25")), ("NIGHT", at("2024-03-31 01:30"))]
    for day, minute in itertools.product(range(0, 140, 3), (0, 3, 5, 10)):
        yield "SLOW", at("2023-12-20 10:00") + dt.timedelta(days=day, minutes=minute)
    yield from [("AAA", at("2024-04-02 08:05"))] * 90
    yield from [
        ("FAR", at(time))
        for time in ("1000-01-01 00:03", "1969-12-31 23:58", "9999-12-31 10:00")
    ]
    for symbol, minute in itertools.product(EDGE_CASE_SYMBOLS, (0, 7)):
        yield symbol, at("2024-04-02 09:00") + dt.timedelta(minutes=minute)


def _make_minute_book(rng, quote_times):
    edge_cases = [
        dict.fromkeys(level_columns(5, "bidsize", "asksize"), 0.0),
        dict.fromkeys(level_columns(5, "bidsize"), 0.0),
        {"l1_askprice": 0.0},
        {"l1_bidprice": 0.0},
        {"l1_askprice": -3.0},
        {"l1_bidprice": 50.0, "l1_askprice": 50.0},
        {"l1_bidsize": -4_000.0},
        {"l3_bidsize": -90_000.0},
        {"l2_bidprice": 400.0},
        {"l4_asksize": None},
        {"l2_bidprice": math.nan},
        {"l1_askprice": -math.inf},
        {IMBALANCE_COLUMN: math.inf, "l5_bidsize": None},
        {"symbol": None},
        {"time_minute": None},
    ]
    rows = []
    for snapshot_id, (symbol, time) in zip(
        (rng.permutation(len(quote_times)) - 50).tolist(), quote_times
    ):
        row = snapshot(snapshot_id, symbol, time, price=rng.integers(3_000, 3_400) / 64)
        row |= {
            name: float(rng.integers(1, 900) * 100)
            for name in level_columns(5, "bidsize", "asksize")
        }
        row |= {
            IMBALANCE_COLUMN: rng.uniform(-1, 1),
            "l1_askprice": row["l1_askprice"] + rng.integers(0, 6) / 64,
        }
        if rng.random() < 0.3:
            row["time_minute"] = (
                f"{time.day}/{time.month}/{time.year} {time.hour}:{time.minute}"
            )
        if rng.random() < 0.1 and symbol != "FAR":
            row["received_at"] = time + dt.timedelta(
                minutes=int(rng.choice([6, 10, 9_000])), microseconds=snapshot_id % 2
            )
        # This symbol's earliest snapshots arrive last, which shifts the end of its warm-up period.
        if symbol == "NIGHT" and time < at("2024-03-25 00:00"):
            row["received_at"] = at("2024-06-01 00:00")
        rows.append(row | (rng.choice(edge_cases) if rng.random() < 0.08 else {}))
    noon = at("2024-04-02 12:00")
    rows += [
        snapshot(10_000 + n, "AAA", noon, time_minute=text)
        for n, text in enumerate(MALFORMED_MINUTES)
    ]
    return [*rows, snapshot(11_000, "BLANK", noon, **dict.fromkeys(level_columns(5)))]


def _make_hourly_bars(rng, quote_times):
    hours = sorted(
        {
            (symbol, time.replace(minute=0))
            for symbol, time in quote_times
            if symbol != "FAR"
        }
    )
    hours += [("BLANK", at("2024-04-02 12:00")), ("UNQUOTED", at("2024-04-02 12:00"))]
    edge_cases = [{"vwap": 0.0}, {"low": 0.0}, {"low": math.nan}, {"twap": math.inf}]
    edge_cases += [{"maxtimehour": None}, {"symbol": None}]
    rows = []
    for symbol, hour in hours:
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3])):
            values = {
                name: rng.uniform(48, 53) for name in ("vwap", "twap", "low", "volume")
            }
            row = bar(
                len(rows),
                symbol,
                hour,
                avg_bid_ask_spread=rng.uniform(0.1, 0.4),
                **values,
            )
            row["time_hour"] = f"{hour:%Y-%m-%d %H}:" + rng.choice(
                ["00", "03:59", "00:00+05:00", "00 or so"]
            )
            row["mintimehour"] = rng.choice(["", f"{hour - dt.timedelta(days=1)}.125"])
            row["received_at"] += dt.timedelta(days=int(rng.choice([0, 0, 0, 40])))
            rows.append(row | (rng.choice(edge_cases) if rng.random() < 0.12 else {}))
    return rows + [
        bar(10_000 + n, "AAA", hours[0][1], time_hour=text)
        for n, text in enumerate(MALFORMED_HOURS)
    ]


def _make_sell_orders(rng, quote_times):
    sizes = [None, -5, 0, 1, 777, 30_000, 250_000, 6_000_000_000]
    rows = []
    for order_id, index in enumerate(rng.integers(len(quote_times), size=400)):
        symbol, time = quote_times[index]
        placed_at = time + dt.timedelta(
            seconds=float(rng.choice([-0.5, 0, 59.999, 700, 50_000]))
        )
        rows.append(
            {
                "order_id": order_id,
                "symbol": symbol,
                "placed_at": placed_at,
                "order_size": rng.choice(sizes),
            }
        )
    rows += [
        rows[0] | {"order_id": 900 + n, field: None}
        for n, field in enumerate(["symbol", "placed_at"])
    ]
    return rows + rows[::9]


def _make_feed_files():
    def make_header(levels):
        return ",".join(
            f"L{k}_{field}"
            for k in levels
            for field in ("BidPrice", "BidSize", "AskPrice", "AskSize")
        )

    def make_quotes(levels):
        return ",".join(f"{50 - k},{4_000 * k},{50 + k},100" for k in levels)

    numeric_cases = [
        "1e1",
        "+.5",
        "5.",
        "-2E-1",
        "1e999",
        " 1",
        "1d",
        "0x1F",
        "Infinity",
        "nan",
        "NA",
        "",
        "#ERR",
        ".",
        "1e",
    ]
    shuffled_levels = [12, 2, 10, 1, 11, 3, 4, 5, 6, 7, 8, 9]
    header = f"Time_Minute,{make_header([1])}"
    line = f"2/4/2024 8:05,{make_quotes([1])}"
    bar_header = "Volume,Time_Hour,VWAP,TWAP,Avg_Bid_Ask_Spread,Low"
    bar_line = "9,2024-04-02 09:03:00+01:00,5,6,0.1,4"
    texts_by_feed = {
        "minute": [
            None,
            "",
            "\n",
            header,
            f"\n{header}\n{line}",
            f"{header.upper()}\n{line}",
            f"{make_header([1])}\n{make_quotes([1])}",
            f"{header}\r\n{line}\r\n\r\n{line}\r\n{header}\r\n{line},1\r\n2/4/2024 8:06,1\r\n,\r\n{line}\r",
            f"{header}\n"
            + "".join(
                f"2/4/2024 8:{n},{text},9000,2,3\n"
                for n, text in enumerate(numeric_cases)
            ),
            f"{header}\n"
            + "".join(f"{time},{make_quotes([1])}\n" for time in MALFORMED_MINUTES),
            f"{make_header(shuffled_levels)},Time_Minute\n{make_quotes(shuffled_levels)},31/03/2024 01:30\n{make_quotes(shuffled_levels)},31/3/2024 1:34",
            f"{header},{make_header([3])},L2_BidPrice,L1_BidSize\n{line},x,x,x,x,x,7\n{line},x,x,x,null,x,7",
            f"Time_Minute,{make_header([1, 2, 3])}\n2/4/2024 8:05,9,6000,1,1,8,-4000,1,1,7,50000,1,1",
            f"{header}\n2/4/2024 8:05,9,0,1,1",
        ],
        "hour": [
            None,
            f"{bar_header}\n",
            f"{bar_header},Note\n{bar_line},ok\n{bar_line},NaN\n\n{bar_line},ok\n9,2024-04-02,5,6,0.1,4,ok",
            f"{bar_header.replace(',Low', ',low')}\n{bar_line}",
        ],
        "Minute": [f"{header}\n{line}", None],
    }
    files = [
        (feed, text)
        for feed, feed_texts in texts_by_feed.items()
        for text in feed_texts
    ]
    rows = [
        {
            "file_id": file_id,
            "symbol": "AAA",
            "feed": feed,
            "received_at": at("2024-04-03 00:00"),
            "csv_text": text,
        }
        for file_id, (feed, text) in enumerate(files)
    ]
    return rows + rows[::7]


def _make_vendor_files(rng, quote_times):
    """Build two histories split across files of increasing book depth, plus revised bars and all edge-case files."""

    def make_minute_file(symbol, minutes, depth):
        fields = [
            (level, field) for level in range(1, depth + 1) for field in LEVEL_HEADERS
        ]
        fields = [fields[index] for index in rng.permutation(len(fields))]
        level_headers = [f"L{k}_{field}" for k, field in fields]
        lines = [
            ["Symbol", "Normalised_Order_Book_Imbalance", *level_headers, "Time_Minute"]
        ]
        for time in minutes:
            price, halted = rng.integers(3_000, 3_400) / 64, time.minute < 5
            quotes = [
                (
                    price + k / 8 * (-1) ** ("Bid" in field) * rng.integers(1, 3)
                    if "Price" in field
                    else 100 * rng.integers(1, 400) * (not halted)
                )
                for k, field in fields
            ]
            imbalance = (
                rng.choice(["#ERR", "NA"])
                if rng.random() < 0.03
                else rng.uniform(-1, 1)
            )
            lines.append([symbol, imbalance, *quotes, f"{time:%d/%m/%Y %H:%M}"])
        return lines

    def make_hour_file(minutes, extra_columns):
        hours = sorted({f"{time:%Y-%m-%d %H}:00" for time in minutes})
        bars = [
            [rng.choice([0, *range(45, 55)]), hour, rng.uniform(0.1, 0.4)]
            for hour in hours + hours[::5]
        ]
        return [
            ["VWAP", "Time_Hour", "Avg_Bid_Ask_Spread", *extra_columns],
            *[bar + ["#ERR"] * len(extra_columns) for bar in bars],
        ]

    rows = _make_feed_files()
    for symbol in ("AAA", "NIGHT"):
        minutes = sorted(
            time for quote_symbol, time in quote_times if quote_symbol == symbol
        )
        files = [
            ("minute", make_minute_file(symbol, minutes[part::3], depth))
            for part, depth in enumerate((1, 5, 12))
        ]
        files += [
            ("hour", make_hour_file(minutes[::step], extra_columns))
            for step, extra_columns in [(90, []), (1, []), (40, ["TWAP"])]
        ]
        for index, (feed, lines) in enumerate(files):
            text = "\r\n".join(",".join(map(str, line)) for line in lines)
            received_at = at("2024-05-02 00:00" if index == 3 else "2024-05-01 00:00")
            rows.append(
                dict(
                    zip(
                        schema.FEED_FILE_TYPES,
                        (100 + len(rows), symbol, feed, received_at, text),
                    )
                )
            )
    return rows + rows[-4:]


def _make_stored_features(rng):
    def make_rows(symbol, count, first_id, label_fn):
        x = rng.normal(size=(count, len(FEATURES))).round(3)
        x[:, 5], x[:, 7] = 0.1, x[:, 6]
        return make_feature_rows(x, label_fn(x), symbol, first_id)

    rows = make_rows(
        "AAA", 600, -100, lambda x: 50 + 8 * x[:, 8] + rng.normal(size=len(x))
    )
    rows += make_rows("FLAT", 40, 1_000, lambda x: np.full(len(x), 50.0))
    rows += [
        row | {"row_id": 3 * row["row_id"]}
        for row in make_rows("ONEFOLD", 24, 2_000, lambda x: 40 + x[:, 0])
    ]
    for index, symbol in enumerate(EDGE_CASE_SYMBOLS):
        rows += make_rows(
            symbol, 1 + index % 4, 3_000 + 10 * index, lambda x: 45 + x[:, 1]
        )
    for n, row in enumerate([*rows[:20] * 3, *rows[600:604]]):
        size = [-1, 9_000, 9_000][n // 20] if n < 60 else 70_000
        price = row[PRICE_LABEL] - (size / 10_000 + n / 100 if n < 60 else 0)
        rows.append(
            row
            | {
                "row_id": 8_000 + n,
                "order_size": size,
                "vol": n / 20 - 1,
                PRICE_LABEL: price,
            }
        )
    edge_cases = [
        {},
        {PRICE_LABEL: None},
        {PRICE_LABEL: math.nan},
        {"slippage": math.inf},
    ]
    edge_cases += [{"vol": None}, {FEATURES[-1]: math.nan}]
    return rows + [
        rows[n // 2] | {"row_id": 9_000 + n} | edge_cases[n % 7 % 6] for n in range(60)
    ]


def _make_saved_models():
    def make_stump(weight, feature, threshold, low, high):
        split = {"feature": feature, "threshold": threshold, "lo": 2, "hi": 1}
        return {
            "weight": weight,
            "nodes": [split, {"leaf_value": high}, {"leaf_value": low}],
        }

    def make_model(model_id, bundle, metric, kind, intercept=0.0, terms=(), trees=()):
        coefficients = [
            {"feature": feature, "weight": weight} for feature, weight in terms
        ]
        return dict(
            zip(
                schema.SAVED_MODEL_TYPES,
                (model_id, bundle, metric, kind, intercept, coefficients, list(trees)),
            )
        )

    stumps = [
        make_stump(0.5, FEATURES[8], 0.0, 44, 56),
        make_stump(0.25, "vol", 0.3, 52, 47),
        make_stump(0.25, FEATURES[5], 0.1, 50, 0),
    ]
    return [
        make_model(1, "live", "mean_mse", "LR", 50.0),
        make_model(
            7,
            "live",
            None,
            "GB",
            1.0,
            [("vol", -0.5)],
            [*stumps, {"weight": 1.0, "nodes": [{"leaf_value": -1.0}]}],
        ),
        make_model(9, "live", "mean_mae", "AB", 99.0, trees=stumps),
        make_model(
            3,
            "previous",
            "mean_mse",
            "LinearSVR",
            50.0,
            [(FEATURES[8], 5.0), ("vol", 0.1), (FEATURES[8], 3.0)],
        ),
        make_model(4, "forest", None, "RF", trees=stumps),
        make_model(12, "Live", "mean_mse", "LR", 50.0),
    ]


def _make_run_configs():
    valid = ([1_000, 90_000, 40_000], [41_000, 41_001, 5], ["45", "T"])
    configs = [
        valid,
        ([-10, 11, 10], [5, 5, 1], ["024", "H"]),
        ([9, 1, 1], [500_000, 900_000, 399_999], ["1", "T"]),
        *[
            (bounds, *valid[1:])
            for bounds in (
                None,
                [],
                [1, 2],
                [1, 9, 0],
                [9, 1, -1],
                [1, None, 1],
                [1, 9, 1, 1],
            )
        ],
        *[(*valid[:2], window) for window in (None, ["5"], ["0", "T"], ["7", "T"])],
        *[(*valid[:2], window) for window in (["5", "t"], ["5", None], ["5\n", "T"])],
        *[
            (*valid[:2], window)
            for window in (
                ["+5", "T"],
                ["9" * 30, "H"],
                ["2000000000", "H"],
                ["5", "T", "T"],
            )
        ],
    ]
    return [
        dict(zip(schema.RUN_CONFIG_TYPES, (config_id, None, *values)))
        for config_id, values in enumerate(configs)
    ]


def write_edge_case_tables(data_dir):
    rng = np.random.default_rng(7)
    quote_times = list(_make_quote_times(rng))
    tables = {
        "minute_book": (_make_minute_book(rng, quote_times), BOOK_TYPES),
        "hourly_bars": (_make_hourly_bars(rng, quote_times), schema.HOURLY_BAR_TYPES),
        "sell_orders": (_make_sell_orders(rng, quote_times), schema.SELL_ORDER_TYPES),
        "feed_files": (_make_feed_files(), schema.FEED_FILE_TYPES),
        "stored_features": (_make_stored_features(rng), schema.FEATURE_TYPES),
        "saved_models": (_make_saved_models(), schema.SAVED_MODEL_TYPES),
        "run_configs": (_make_run_configs(), schema.RUN_CONFIG_TYPES),
        "vendor_files": (_make_vendor_files(rng, quote_times), schema.FEED_FILE_TYPES),
    }
    for name, (rows, column_types) in tables.items():
        write_parquet(
            data_dir / f"{name}.parquet",
            [rows[n] for n in rng.permutation(len(rows))],
            column_types,
        )
