"""Edge-case test tables. All names, addresses and malformed values are synthetic."""

from datetime import datetime, timedelta
from random import Random

from tallyfold.sources.tables import (
    ACTIVITY_LINES,
    ACTIVITY_REPORTS,
    DATE_RANGES,
    PEOPLE,
    SALE_RECORDS,
)

# "Aa" and "BB" have colliding hashes, the long word hashes to the minimum integer, and the last two
# IDs sort differently by code point than by UTF-16 code unit.
IDS = [
    None,
    "",
    " ",
    "Aa",
    "BB",
    "aa",
    "a###b",
    "polygenelubricants",
    "河口",
    "Ａ",
    "😀",
]
COUNTS = [
    *("0", "1", "1", "7", "7", "70", "-3", "+4", " 5\x0b", "007"),
    *("2147483647", "2147483647", "-2147483648", "2147483648"),
    *(None, "", "x", "1.0", "1e3", "１２", "\x015"),
]
DATES = [
    *(
        "2014-01-01",
        "2014-01-02",
        "2014-06-30",
        "2014-07-01",
        "2014-12-30",
        "2014-12-31",
    ),
    *(
        "2015-01-01",
        "2015-01-02",
        "2015-02-28",
        "2015-03-01",
        "2015-10-18",
        "2015-12-31",
    ),
    *(
        "2016-01-01",
        "2016-02-28",
        "2016-02-29",
        "2016-12-30",
        "2013-07-01",
        "9999-12-31",
    ),
    *(
        "2015",
        "2015-3",
        "2015-3-4",
        " 2014-03-04\t",
        "2015-03-04T09:30",
        "2014-03-04 in 2016",
    ),
    *("0001-01-01", "1582-10-10", "1900-01-01"),
    *(
        None,
        "",
        "2015-02-29",
        "2015/03/04",
        "20150304",
        "+2015-03-04",
        "0000-01-01",
        "2015-03 x",
    ),
]
ADDRESSES = [
    *(
        "北岭 河口 东桥",
        "北岭  河口\t东桥\r\n",
        "北岭　河口 东桥",
        "North Mill Lane 4 lane",
    ),
    *(None, "", " ", "\x0b\f", " a", "a  b ", "A\xa0B", "İZ ΟΔΟΣ", "x " * 3000),
]
NAMES = [
    None,
    "",
    "  ",
    "Aa",
    "BB",
    "岚汀",
    "砚泠澜",
    " ab",
    "😀",
    "a😀",
    "Ann, [Bo]\n",
]


def make_tables(seed=0):
    rng = Random(seed)
    return {
        ACTIVITY_REPORTS: make_reports(rng),
        ACTIVITY_LINES: [
            (name, 10 * index - 50, line)
            for name, lines in make_text_files(rng).items()
            for index, line in enumerate(lines)
        ],
        PEOPLE: make_people(rng),
        SALE_RECORDS: make_sales(rng),
        DATE_RANGES: make_date_ranges(),
    }


def make_reports(rng):
    """Generate skewed reports: a third come from one terminal, and one is heavily duplicated."""
    arrivals = [
        datetime(2014, 1, 1),
        datetime(2014, 10, 19, 0, 30),
        datetime(2015, 10, 18, 0, 30),
    ]
    arrivals += [datetime(2015, 12, 31, 8), datetime(2016, 2, 29, 23, 59, 59, 999999)]
    arrivals += [datetime(2016, 7, 1)]
    day = timedelta(days=1)
    tick = timedelta(microseconds=1)
    delays = [
        0 * day,
        day,
        day + tick,
        7 * day,
        7 * day + tick,
        -day,
        -day - tick,
        16000 * day,
    ]
    rows = []
    for report_id in rng.sample(range(-500, 500), 400):
        sender_ids = [rng.choice(IDS) for _ in range(3)]
        if rng.random() < 1 / 3:
            sender_ids = ["Aa", rng.choice(["hall", "hall", "hall", None]), "terminal"]
        received_at = rng.choice(arrivals) + rng.randrange(3) * day
        reported_at = None if rng.random() < 0.1 else received_at - rng.choice(delays)
        rows.append(
            (report_id, *sender_ids, rng.choice(COUNTS), reported_at, received_at)
        )
    return _with_duplicates(rng, rows)


def make_text_files(rng):
    fields = [text for text in IDS if text is not None] + ["\\N"]
    counts = [text for text in COUNTS if text is not None]
    suffixes = ["", "", "", "\t", "\t\t", "\textra", "\t\textra\t"]

    def make_line():
        if rng.random() < 0.1:
            return rng.choice(["", "\t\t\t", "a\tb", "a,b,c,1", "a\tb\tc\t"])
        parts = [*rng.choices(fields, k=3), rng.choice(counts)]
        return "\t".join(parts) + rng.choice(suffixes)

    line_counts = {
        "B.tsv": 600,
        "a 1+2%.tsv": 40,
        "a!.tsv": 40,
        "a10.tsv": 1,
        "a9.tsv": 90,
    }
    return {
        name: [make_line() for _ in range(count)] for name, count in line_counts.items()
    }


def make_people(rng):
    ages = [None, -1, 0, 1, 4, 5, 18, 19, 64, 65, 999]
    random_people = [(rng.choice(NAMES), rng.choice(ADDRESSES)) for _ in range(200)]
    people = random_people + [("砚泠澜", "北岭 河口 东桥")] * 100
    ids = rng.sample(range(-500, 500), len(people))
    return [
        (person_id, *person, rng.choice(ages)) for person_id, person in zip(ids, people)
    ]


def make_sales(rng):
    """Generate sales with repeated corrections that can change their state and year."""
    amounts = [None, 0.0, 0.1, 0.2, -0.3, 19.99, -250.0, 1234.56, 98765432109.87]
    base_times = [
        datetime(2014, 5, 1),
        datetime(2015, 12, 31, 23, 55),
        datetime(2016, 1, 1),
    ]
    timestamps = [
        start + timedelta(minutes=minute) for start in base_times for minute in range(4)
    ]
    versions = rng.sample(
        [(sale_id, ts) for sale_id in range(200) for ts in timestamps], 500
    )
    rows = [
        (
            sale_id,
            rng.choice(NAMES),
            *rng.choices(amounts, k=2),
            rng.choice(["XA", "XA", "XA", "xa", "XB", "", None]),
            rng.choice(DATES),
            booked_at,
        )
        for sale_id, booked_at in versions
    ]
    rows.append((900, "Undated", 5.0, 0.0, "QU", "unknown", base_times[0]))
    rows.append((901, "Moved", 5.0, 0.0, "QM", "2015-05-05", base_times[0]))
    rows.append((901, "Moved", 5.0, 0.0, "XA", "2015-05-05", base_times[1]))
    return _with_duplicates(rng, rows)


def make_date_ranges():
    bounds = [
        (datetime(2015, 1, 1), datetime(2015, 12, 31)),
        (datetime(2015, 1, 1), datetime(2015, 12, 31)),
        (datetime(2014, 12, 31, 23, 59), datetime(2015, 12, 31, 0, 0, 0, 1)),
        (datetime(2014, 6, 30, 12), datetime(2016, 2, 29, 12)),
        (datetime(2016, 2, 29, 18), datetime(2016, 3, 1, 6)),
        (datetime(2015, 9, 1), datetime(2015, 6, 1)),
        (datetime(2015, 3, 1), datetime(2015, 3, 1)),
        (datetime(1900, 1, 1), datetime(9999, 12, 31, 1)),
        (None, datetime(2015, 6, 1)),
        (datetime(2015, 6, 1), None),
    ]
    return [(range_id, None, *pair) for range_id, pair in enumerate(bounds)]


def _with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, 30) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows
