"""Generators for a small feed with many edge cases.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

from tests.support import (
    CLOSE,
    DAY,
    HOUR,
    MINUTE,
    Tick,
    csv_line,
    to_utc_datetime,
    write_dataset,
)

VALUES = {
    "AAA": 1.0,
    "BBB": 0.8,
    "CCC": 150.0,
    "DDD": 0.02,
    "EEE": 7.5,
    "XXX": 3.0,
    "YYY": 4.0,
}
PAIRS = ["AAABBB", "BBBAAA", "BBBCCC", "AAACCC", "CCCDDD", "DDDEEE", "BBBDDD", "XXXYYY"]
EDGE_CASE_PAIRS = [
    "",
    "aaabbb",
    " AAABBB",
    "AAA/BBB",
    "ＡＡＡＢＢＢ",
    "AAABBB.SPOT",
    'A,"B',
    "AAAAAA",
    "𝔸𝔹",
]
EDGE_CASE_RATES = [
    "0",
    "0",
    "0",
    "-1.5",
    "0.0000000001",
    "9999999999.9999999999",
    "123456.0123456789",
]

# Covers closes before and after the start of DST, a weekend, midnight, whole hours and 1970.
SPRING_CLOSE = CLOSE + 19 * DAY - HOUR
LAST_EVENT_MS = SPRING_CLOSE + DAY + 12 * HOUR + 10_000
BOUNDARY_TIMES_MS = [
    *(CLOSE + days * DAY for days in (0, 1, 4, 17, 18)),
    *(CLOSE + hours * HOUR for hours in range(1, 7)),
    *(SPRING_CLOSE + hours * HOUR for hours in (0, 1, 2, 19, 24, 33)),
    *(LAST_EVENT_MS - ms for ms in (0, MINUTE, HOUR, DAY, 7 * DAY)),
    CLOSE // 1000,
    0,
]
BOUNDARY_OFFSETS_MS = [
    -60_000,
    -30_001,
    -30_000,
    -29_999,
    -1,
    0,
    0,
    1,
    29_999,
    30_000,
    30_001,
    300_000,
]

EDGE_CASE_LINES = [
    "",
    "event_id,event_time,ccy_couple,rate",
    "1,2,AAABBB",
    "1,2,AAABBB,3,4",
    '1,2,"AAA,BBB"',
    '"901","1708466390000","A,""B","1.5"',
    '902,\\N,"\\N",\\N',
    "903,-5,,-0.00000000005",
    '904,0005,"",9999999999.99999999994',
    "905,5,AAABBB,9999999999.99999999995",
    "906,5, AAABBB ,1\r",
    "907, 5,AAABBB,+1",
    "908,5.0,AAABBB,1e3",
    "909,５,AAABBB,.5",
    "910,5,𝔸𝔸𝔸𝔸𝔸𝔹𝔹𝔹𝔹𝔹,1",
    "911,5,AAABBBCCCDD,1.",
    '912,5,AAABBB,"1,000"',
    '913,5,AA"BB,"1.5',
    "9223372036854775807,5,AAABBB,1",
    "9223372036854775808,9223372036854775808,AAABBB,1",
    "\\N,soon,MUCH_TOO_LONG_A_PAIR,--",
    ",,,",
]
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b"heartbeat",
    b"null",
    b"12",
    b'{"ccy_couple": "AAABBB", "rate": 1.0',
    b'{"ccy_couple": "AAA\xff", "rate": 1.0, "change": "0.000%"}',
    b'[{"ccy_couple": "AAABBB", "rate": 1.0, "change": "0.000%"}]',
    b'{"ccy_couple": "AAABBB", "rate": 1.0, "change": "0.000%"} trailing',
    b'{"ccy_couple": "AAABBB", "rate": 1.0, "change": "0.000%"},{"_seal": 1}',
    b"{'ccy_couple': 'AAABBB', 'rate': 1.0, 'change': '0.000%'}",
    b"{}",
    b'{"ccy_couple": "AAABBB", "rate": "1.0", "change": "0.000%"}',
    b'{"ccy_couple": 7, "rate": 1.0, "change": "0.000%"}',
    b'{"ccy_couple": "AAABBB", "rate": true, "change": "0.000%"}',
    b'{"ccy_couple": "AAABBB", "rate": 1.0, "change": null}',
    b'{"CCY_COUPLE": "AAABBB", "RATE": 1.0, "CHANGE": "0.000%"}',
    b' {\n"change":"9.000%","x":{"rate":0},"rate":2e-3,"ccy_couple":"\\u0041AABBB"} ',
    b'{"ccy_couple": "", "rate": 3, "change": ""}',
]
CHANGE_LABELS = [
    "0.000%",
    "0.000%",
    "0.499%",
    "0.500%",
    "-0.500%",
    "-0.499%",
    "N/A",
    "1.5%",
    "+0.900%",
]


def _time(rng: random.Random) -> int:
    offset_ms = (
        rng.choice(BOUNDARY_OFFSETS_MS)
        if rng.random() < 0.4
        else rng.randint(-45_000, 20_000)
    )
    return min(
        LAST_EVENT_MS,
        rng.choice([CLOSE, LAST_EVENT_MS, *BOUNDARY_TIMES_MS]) + offset_ms,
    )


def _pair(rng: random.Random) -> str:
    return rng.choice(
        rng.choice([PAIRS, PAIRS, PAIRS, PAIRS[:1], PAIRS[:1], EDGE_CASE_PAIRS])
    )


def _inject_nulls(rng: random.Random, *values) -> list:
    return [None if rng.random() < 0.03 else value for value in values]


def generate_edge_case_ticks(rng: random.Random, count: int = 2_500) -> list[Tick]:
    ticks, event_id = [], 2**60
    while len(ticks) < count:
        pair = _pair(rng)
        fair_rate = VALUES.get(pair[:3], 1.0) / VALUES.get(pair[3:], 1.0)
        rate = f"{fair_rate * (1 + rng.randint(-12, 12) / 10_000):.10f}"
        rate = Decimal(rng.choice(EDGE_CASE_RATES) if rng.random() < 0.12 else rate)
        values = _inject_nulls(rng, _time(rng), pair, rate)
        for _ in range(rng.choice([1] * 12 + [2, 4])):
            event_id += rng.randint(1, 3)
            ticks.append(Tick(event_id, *values))
    return ticks


def generate_edge_case_lines(rng: random.Random, ticks: list[Tick]) -> list[tuple]:
    duplicates = rng.choices(ticks, k=600)
    updates = [
        tick._replace(event_time=_time(rng)) for tick in rng.choices(ticks, k=100)
    ]
    inserts = [
        tick._replace(event_id=tick.event_id + 2**40)
        for tick in rng.choices(ticks, k=200)
    ]
    all_lines = [
        *map(csv_line, duplicates + updates + inserts),
        *EDGE_CASE_LINES,
        *EDGE_CASE_LINES,
    ]
    rng.shuffle(all_lines)
    lines_by_file = {
        "a.csv": all_lines[:100],
        "a 2.csv": all_lines[100:700],
        "b.csv": [],
        "ü+%.csv": all_lines[700:],
    }
    headers = {"a.csv": "7,7,LOOKSGOOD,7"}
    return [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(
            [headers.get(name, "id,time,pair,rate"), *lines], start=1
        )
    ]


def generate_edge_case_messages(rng: random.Random, count: int = 600) -> list[tuple]:
    """Generate topic records in delivery order, with increasing offsets except for redeliveries."""
    records, offset = [], 0
    for n in range(count):
        offset += rng.randint(1, 4)
        fields = {"ccy_couple": _pair(rng), "rate": rng.randint(1, 3) / 4}
        payload = json.dumps({**fields, "change": rng.choice(CHANGE_LABELS)}).encode()
        if n % 10 == 0:
            payload = EDGE_CASE_PAYLOADS[n // 10 % len(EDGE_CASE_PAYLOADS)]
        sent_at_ms = (
            _time(rng) if n < count // 2 else LAST_EVENT_MS - rng.randint(0, 9) * 50_000
        )
        records.append((offset, to_utc_datetime(sent_at_ms), payload))
        if rng.random() < 0.1:
            records.append(rng.choice(records))
    return records


def generate_edge_case_lookups(rng: random.Random, count: int = 400) -> list[tuple]:
    amounts = [Decimal(text) for text in ("0", "-0.05", "1234.56", "9999999999999.99")]
    lookups = [
        (n, *_inject_nulls(rng, _time(rng), _pair(rng), rng.choice(amounts)))
        for n in range(count)
    ]
    return lookups + rng.choices(lookups, k=40)


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    ticks = generate_edge_case_ticks(rng)

    def generate_board_rows(pairs: list[str]) -> list[tuple]:
        return [
            (pair, Decimal(rng.randint(1, 2)), rng.choice(CHANGE_LABELS))
            for pair in pairs
        ]

    return write_dataset(
        data_dir,
        ticks=ticks,
        tick_lines=generate_edge_case_lines(rng, ticks),
        hourly_board=generate_board_rows(["RETIRED", *PAIRS[:5], *EDGE_CASE_PAIRS[:3]]),
        minute_board=generate_board_rows(["GONE", *PAIRS[2:], *EDGE_CASE_PAIRS[:5]]),
        rate_messages=generate_edge_case_messages(rng),
        rate_lookups=generate_edge_case_lookups(rng),
        tick_reviews=[
            (tick.event_id, rng.choice([True, False, None]))
            for tick in rng.choices(ticks, k=500)
        ],
    )
