"""Small input tables that cover edge cases while respecting their key constraints.

All data is synthetic, and the dump text is deliberately malformed. It includes nulls, dangling
foreign keys, duplicate rows, ties, numeric boundary values and unusual Unicode.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

NO_BREAK = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"
WIDE_SPACE = "\N{EM SPACE}"
INT_MAX = 2**31 - 1
INT_MIN = -(2**31)
BEYOND_LONG = 10**20

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_KEYS = ["", " A1", "a1", "ELEVENCHARS", "\N{FULLWIDTH TILDE}", "\N{VIOLIN}"]
ASINS = ["0000000108", *EDGE_CASE_KEYS, *(f"A{n}" for n in range(33))]
CUSTOMERS = ["CGUEST", "cguest", *EDGE_CASE_KEYS, *(f"C{n}" for n in range(14))]
TITLES = [
    None,
    "",
    "Tides",
    "Tides Subtitle: A Guide",
    'tab\tand "quote"',
    "x" * 101,
    "é" * 100,
]
RANKS = [None, 0, -1, 1, 1, 2, 5, 5, 9, 40, 41, 20_000, 70_000, INT_MAX, INT_MIN]
COUNTS = [None, 0, 0, 1, 2, 3, 3, 6, 7, 8, -2, INT_MAX]
GROUPS = [(1, "Book"), (2, "book"), (4, "Unknown"), (5, ""), (7, "Unused"), (8, "Toy")]
TOKENS = [
    "Books[1]",
    "Maps[2]",
    "Maps[3]",
    "[4]",
    "Misc",
    " Pad [5] x[6]",
    "Moved[2]",
    "a[b][7]",
]
START_TIME = datetime(2025, 3, 28, 23, 0)


def _generate_review_line(choice) -> str:
    review_date = choice(
        ["2020-1-2"] * 6
        + ["2020-01-03", "2020-2-29", "2021-2-29", "0000-1-1", "1500-3-1"]
    )
    label = choice(["cutomer: "] * 9 + ["customer: ", "Customer:", "cutomer:"])
    separator = choice(["  "] * 8 + ["\t", NO_BREAK])
    prefix = choice(
        ["    "] * 12
        + ["   ", "      ", "    * 1", "\t\t\t\t", f"    {LINE_SEPARATOR}"]
    )
    votes = choice([0, 3, 8, 8, INT_MAX, BEYOND_LONG, -1])
    helpful = choice([0, 1, "02", 9])
    suffix = choice(
        [f"helpful:   {helpful}"] * 8 + [f"HELPFUL:{helpful} (edited)", "help"]
    )
    customer_id = choice([*CUSTOMERS, "a:b$1"])
    return f"{prefix}{review_date}{separator}{label}{customer_id}  rating: {choice('12345')}  votes: {votes}{separator}{suffix}"


def _generate_record(rng: Random, record_id: int) -> list[str]:
    choice = rng.choice
    path_segments = [
        *TOKENS,
        "",
        f"Big[{2**31}]",
        f"Huge[{BEYOND_LONG}]",
        "L" * 100 + "[8]",
    ]

    def generate_category_line() -> str:
        indent = choice(["   "] * 6 + ["", "\t\t ", "     "])
        return f"{indent}|" + "|".join(
            rng.choices(path_segments, k=choice([0, 1, 3, 4]))
        )

    def generate_similar_line() -> str:
        count = choice([" 0", " 2", " 2", " 9", "2", "", f" {BEYOND_LONG}"])
        return f"  similar:{count}  " + choice(["  ", WIDE_SPACE]).join(
            rng.sample(ASINS, 4)
        )

    lines = [
        choice(
            [f"Id:   {record_id}"] * 5
            + ["Id:7x", "Id:", f"Id: {2**31}", f"Id: {BEYOND_LONG}"]
        ),
        choice(["ASIN: "] * 8 + ["ASIN:"]) + choice([*ASINS, "NEW1", "NEW2 (old)"]),
        f"  title:{choice([' ', ' ', '', NO_BREAK])}{choice([*TITLES[1:], f'a{LINE_SEPARATOR}b'])}",
        "  group:"
        + choice([" Book", " Book", " Video Games", "", " Électro_2-x", " -", "Toy"]),
        "  salesrank: "
        + choice(["5", "12", "-1", "+4", "0", "NA", "1,2", "1.0", str(BEYOND_LONG)]),
        *(generate_similar_line() for _ in range(choice([0, 1, 1, 2]))),
        "  categories:" + choice([" 2", "1", ""]),
        *(generate_category_line() for _ in range(choice([0, 1, 2, 3]))),
        "  reviews:" + choice([" total: 3", "total:0", "", " total: many"]),
        *(_generate_review_line(choice) for _ in range(choice([0, 3, 3, 12]))),
        choice(["", "", " \t"]),
    ]
    for _ in range(choice([0, 0, 1, 3])):
        noise_lines = [
            "",
            "junk",
            "ASIN: A2",
            "ASIN:",
            "  title:",
            "  categories: 1",
            "a\rb",
        ]
        lines.insert(
            rng.randrange(len(lines)), choice([choice(lines), choice(noise_lines)])
        )
        del lines[rng.randrange(len(lines))]
    return [line + choice([""] * 12 + [" ", NO_BREAK]) for line in lines]


def _generate_dump_lines(rng: Random) -> list[tuple]:
    """Generate dump lines with sparse line numbers, so most records span partition boundaries."""
    invalid_lines_by_file = {
        7: ["  salesrank: 2147483648"],
        30: [
            "  reviews:",
            "    2020-1-2  cutomer: ONLYHERE  rating: 0  votes: 1  helpful: 1",
        ],
        31: [
            "  reviews:",
            "    2020-1-2  cutomer: C1  rating: 1  votes: 2147483648  helpful: 1",
        ],
    }
    files = {12: [""], 13: ["# nothing but a preamble"]}
    for file_id in (2, 7, 9, 10, 30, 31, 100):
        lines = [
            "ASIN: A5",
            *(line for n in range(14) for line in _generate_record(rng, n)),
        ]
        lines += ["Id: 99", "ASIN: A6", *invalid_lines_by_file.get(file_id, [])]
        files[file_id] = [line + "\r" for line in lines] if file_id == 9 else lines
    return [
        (file_id, index * 2500 + 1, line)
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _generate_reviews(rng: Random) -> list[tuple]:
    choice = rng.choice
    dates = [
        date(2020, 1, 2) + timedelta(days)
        for days in (0, 1, 29, 30, 31, 400, 1460, 1500)
    ]
    reviews = {}
    for _ in range(700):
        key = (
            choice(ASINS[:3] * 4 + ASINS[:34] + ["GONE"]),
            choice(CUSTOMERS),
            choice(dates),
        )
        reviews[key] = (
            choice([None, 1, 2, 3, 4, 5, 5, 5, 9, -3]),
            choice(COUNTS),
            choice(COUNTS[:-1]),
        )
    for edition_asin, n_copied in (("A27", 6), ("A28", 6), ("A29", 6), ("A30", 5)):
        for n in range(n_copied):
            reviews[edition_asin, f"C{n}", dates[0]] = (n or None, choice(COUNTS), 0)
    reviews["A31", "C1", dates[0]] = (None, 4, None)
    return [(*key, *values) for key, values in reviews.items()]


def _generate_feeds(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    asins = [None, "NEW1", "NEW2", "NEW3", *ASINS[:12]]

    def generate_timestamp() -> datetime:
        minutes = (
            choice([0, 10, 30, 60, 90, 121, 150, 180, 181])
            + choice([0, 0, 1, 7, 8]) * 24 * 60
        )
        return START_TIME + timedelta(
            minutes=minutes, microseconds=choice([0, 0, 0, 1])
        )

    reviews = [
        (
            entry_id * 7,
            generate_timestamp(),
            choice([*asins, "NEVER", f"LATE{entry_id % 25}"]),
            choice([None, "STRANGER", *CUSTOMERS[:6]]),
            choice(
                [
                    None,
                    date(2020, 1, 2),
                    date(2025, 3, 21),
                    date(2025, 3, 22),
                    date(2030, 1, 1),
                ]
            ),
            choice([None, 1, 2, 3, 4, 5, 5, 0, 2**40]),
            choice([*COUNTS, None, 2**31]),
            choice([*COUNTS, None, INT_MIN, INT_MIN - 1]),
            choice(
                [None, [], ["votes"], ["helpful", None], ["Votes", "rating"], [None]]
            ),
        )
        for entry_id in range(600)
    ]
    crawls = [
        (
            entry_id * 3,
            choice([generate_timestamp()] * 9 + [None]),
            choice([choice(asins), choice(asins), f"LATE{entry_id % 25}"]),
            choice(TITLES[:2] * 4 + TITLES),
            choice([None, 5] * 8 + [*RANKS, 2**31]),
            choice([None, "Unknown"] * 3 + ["Book", "Fresh"]),
        )
        for entry_id in range(160)
    ]
    return {"review_feed": reviews + reviews[::9], "product_feed": crawls + crawls[::9]}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice
    link_asins = [*ASINS, "GONE"]
    removal_targets = [
        *(("product", key) for key in ("A1", "A1", "GONE", None, "", "A32")),
        *(("customer", key) for key in ("cguest", "C13")),
        *(("category", key) for key in ("Maps[2]", "maps[3]")),
        *(("group", key) for key in ("Book", "Book", "Unused", "Toy")),
        ("Product", "A2"),
    ]
    return {
        "product_group": GROUPS,
        "category": [(index * 2, token) for index, token in enumerate(TOKENS[:6])],
        "product": [
            *(
                (key, choice(TITLES), choice(RANKS), choice([1, 1, 1, 2, 4, 5, 9]))
                for key in ASINS[:-1]
            ),
            (ASINS[-1], "The only toy", 3, 8),
        ],
        "reviewer": [(customer,) for customer in [*CUSTOMERS[:-1], "SILENT"]],
        "product_category": [
            (choice(link_asins), choice([0, 0, 2, 4, 6, 8, 11])) for _ in range(90)
        ],
        "product_similar": [
            (choice(link_asins + ASINS[:1] * 14), choice(link_asins))
            for _ in range(110)
        ],
        "review": _generate_reviews(rng),
        "dump_lines": _generate_dump_lines(rng),
        "removal_requests": [
            (n, START_TIME, *target) for n, target in enumerate(removal_targets)
        ],
        **_generate_feeds(rng),
        "marketplace_review": [
            (n, *review) for n, review in enumerate(_generate_reviews(rng) * 2)
        ],
    }
