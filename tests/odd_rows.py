"""Generate raw tables by sampling edge-case values. All names and addresses are synthetic.

The value lists are short so that duplicate keys, version ties and order line collisions are common.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

NAN = float("nan")

BAD_DATES = [
    *(None, "", "pending", "2016-02-30"),
    *("3/14/2016", "2016-1-2", "0000-01-01", "2016-01-02 "),
]
DAYS = [
    *(
        "2014-12-31",
        "2015-01-01",
        "2015-02-28",
        "2015-12-31",
        "2016-01-01",
        "2016-01-02",
    ),
    *(
        "2016-01-05",
        "2016-02-28",
        "2016-02-29",
        "2016-03-31",
        "2016-04-01",
        "2016-12-31",
    ),
    *(
        "2017-01-01",
        "2017-02-28",
        "2017-06-30",
        "2017-07-01",
        "2017-10-15",
        "2018-01-01",
    ),
]
MONEY = [
    None,
    NAN,
    0.0,
    -0.0,
    10.0,
    10.0,
    19.99,
    0.00005,
    -0.00005,
    2.67455,
    -3.5,
    123456789.1234,
]
CITIES = [None, "", " ", "Arden", "arden", "Zell", "Éde", "ｚ", "\U0001f6b2"]
INSTANTS = [
    datetime(2015, 3, 29, 2, 30),
    datetime(2016, 1, 2),
    datetime(2016, 1, 2, 0, 0, 0, 1),
    datetime(2016, 1, 1, 23, 59),
    datetime(2016, 2, 29, 12),
    datetime(2017, 7, 1),
]


def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        rows = [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    def generate_order_lines(count: int) -> list[dict]:
        return generate_rows(
            count,
            order_date=DAYS * 3 + BAD_DATES,
            order_number=[
                None,
                "",
                "a",
                "A",
                "A ",
                "A/1",
                *(f"SO{n}" for n in range(60)),
            ],
            order_line_item=[None, -1, 0, 1, 1, 1, 2, 2, 3, 7],
            product_key=[None, -1, 99, *range(1, 9), *range(1, 9)],
            customer_key=[None, 98, 99, *[1] * 8, *range(2, 16)],
            territory_key=[None, -1, 99, 1, 1, 1, 2, 3, 4],
            order_quantity=[None, -2, 0, 1, 1, 1, 2, 40],
            unit_price=MONEY,
            product_standard_cost=MONEY,
            discount_amount=MONEY,
            tax_amount=MONEY,
            freight=MONEY,
        )

    def generate_customers(count: int, keys: list) -> list[dict]:
        return generate_rows(
            count,
            customer_key=keys,
            prefix=[None, "", "DR.", " "],
            first_name=[None, "", "Ana", " ANA", "Bo", "Éva", "éva"],
            last_name=[None, "Silva", "silva ", "Roy"],
            email_address=[
                None,
                None,
                "",
                " ",
                *(f"p{n}@mail.example" for n in range(30)),
            ],
            birth_date=[
                "1900-01-01",
                "1960-05-05",
                "2000-12-31",
                "2031-01-01",
                "0001-01-01",
            ]
            + BAD_DATES[:4],
            marital_status=[None, "M", "M", "S", "m", "S ", "", "U"],
            gender=[None, "M", "F", "F", "x", ""],
            annual_income=[
                None,
                "",
                "24999.99",
                "25000",
                "$75,000 ",
                "150000",
                "-5",
                "1.",
                "1e5",
            ],
            total_children=[None, 0, 3],
            education_level=[None, "", "College"],
            occupation=[None, "Unknown", "Clerk", "two\nlines"],
            home_owner=[None, "Y", "Y", "N", "y"],
            city=CITIES,
        )

    arrival_times = [
        datetime(2018, 1, 3, 23, 30) + timedelta(hours=13 * n) for n in range(0, 90, 9)
    ]
    arrival_times += [
        datetime(2018, 1, 4, 23, 59),
        datetime(2018, 1, 5),
        datetime(2018, 3, 25, 2, 30),
    ]
    feed = [
        {"feed_id": feed_id, "received_at": rng.choice(arrival_times), **row}
        for feed_id, row in enumerate(generate_order_lines(200))
    ]
    updates = [
        {"update_id": update_id, "changed_at": rng.choice(INSTANTS), **row}
        for update_id, row in enumerate(
            generate_customers(80, [None, 99, 1, 1, 1, *range(2, 9)])
        )
    ]
    days = [
        date(2015, 1, 1) + timedelta(n)
        for n in range(1090)
        if n not in (365, 366, 424, 425)
    ]
    return {
        "sales_2015": generate_order_lines(150),
        "sales_2016": generate_order_lines(200),
        "sales_2017": generate_order_lines(250),
        "sales_feed": feed + rng.sample(feed, 30),
        "customers": generate_customers(30, [None, *range(1, 15)]),
        "customer_updates": updates,
        "calendar": [
            {"calendar_date": text}
            for text in [*map(str, days), *DAYS[1:4], *BAD_DATES]
        ],
        "products": generate_rows(
            14,
            product_key=[None, *range(1, 9)],
            product_name=[None, 'Road, "26"', "Trail", "trail", "Élan"],
            product_subcategory_key=[None, 10, 10, 10, 20, 30, 99],
            product_color=[None, "", "Red"],
            product_size=[None, "L"],
            product_price=[None, NAN, 10.0, 19.99, 2.67455],
            product_cost=[None, 4.0],
        ),
        "product_subcategories": _rows_to_dicts(
            ("product_subcategory_key", "subcategory_name", "product_category_key"),
            *[
                (10, "Road", 1),
                (10, "Road", 1),
                (20, None, 2),
                (30, "Caps", 9),
                (None, "Lost", 1),
            ],
        ),
        "product_categories": _rows_to_dicts(
            ("product_category_key", "category_name"),
            *[(1, "Bikes"), (2, "bikes"), (2, None), (None, "Bikes")],
        ),
        "territories": _rows_to_dicts(
            ("sales_territory_key", "region", "country", "continent"),
            (1, "West", "United States", "America"),
            (1, "East", "United States", "America"),
            (2, None, "united states", "America"),
            (3, " ", "", None),
            (-1, "Real", "France", "Europe"),
            (5, "Unsold", "France", "Europe"),
            (None, "West", "France", "Europe"),
        ),
    }


def _rows_to_dicts(columns: tuple[str, ...], *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row)) for row in rows]
