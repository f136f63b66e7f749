"""Synthetic test data for a small retail chain, covering the edge cases the inputs may contain.

The malformed exports below are deliberately corrupted; none of this is real data.
"""

import random
from datetime import date, datetime, timedelta

NAN = float("nan")
LARGE_SHOP_ID = 5_000_000_000
LARGE_ITEM_ID = 2**31

_SHOPS = [-3, 0, 1, 2, 7, LARGE_SHOP_ID]
_ITEMS = [*range(1, 14), LARGE_ITEM_ID]
_COUNTS = [1.0] * 12 + [2.0, 3.0, 0.5, 0.0, -1.0, 19.75, 25.0, 400.0, None, NAN]

# History starts before month 0, skips month 20 altogether, and runs past the forecast month.
_MONTHS = [month for month in range(-1, 36) if month != 20]


def _make_daily_sales() -> list[tuple]:
    rng = random.Random(7)
    rows = []
    for month in _MONTHS:
        shops = rng.sample(_SHOPS, 4)
        items = rng.sample(_ITEMS, rng.randint(3, 8))
        for _ in range(24):
            sale_date = date(2021, 1, 1) + timedelta(
                days=30 * month + rng.randrange(30)
            )
            price = rng.choice([99.0, 1234567.891, 1e-5, -1.0, NAN, None])
            shop, item = rng.choice(shops), rng.choice(items)
            rows.append((sale_date, month, shop, item, price, rng.choice(_COUNTS)))
    hot_key_rows = [(date(2023, 9, 1), 32, 1, 2, 10.0, 0.25)] * (len(rows) // 2)
    return [
        *rows,
        *rows[::40],
        *hot_key_rows,
        (None, None, None, None, None, None),
        (None, None, None, None, None, None),
        (date(2024, 5, 5), 40, None, 1, 5.0, 3.0),
        (date(2023, 10, 5), 33, 99, None, 5.0, 3.0),
        (date(2023, 10, 5), None, 1, 1, NAN, NAN),
        (None, 3, 50, 1, 5.0, -2.0),
        (None, 5, 1, 60, 5.0, None),
    ]


def _make_late_sales() -> list[tuple]:
    rng = random.Random(11)
    sales = [
        (rng.randrange(40), rng.choice([*range(28, 34), 2, None]), rng.choice(_SHOPS))
        + (rng.choice([*_ITEMS, None]), rng.choice(_COUNTS))
        for _ in range(70)
    ]
    sales += [(100, 20, 1, 1, 4.0), (101, 31, 77, 88, -1.0), (102, 30, 2, 3, 5.0)]
    delivery_ids = list(range(len(sales)))
    rng.shuffle(delivery_ids)
    return [
        (
            delivery_id,
            report_id,
            datetime(2023, 11, 1, 23, 30) + timedelta(hours=delivery_id),
        )
        + (
            rng.choice([date(2023, 8, 1 + report_id % 28), None]),
            month,
            shop,
            item,
            NAN,
            units,
        )
        for delivery_id, (report_id, month, shop, item, units) in zip(
            delivery_ids, sales, strict=True
        )
    ]


def _make_forecast_pairs() -> list[tuple]:
    pairs = [(shop, item) for item in [*_ITEMS, 60, 999] for shop in [*_SHOPS, 50, 404]]
    return [(1000 - 3 * i, *pair) for i, pair in enumerate([*pairs, pairs[0]])]


_NAMES = [
    "***Alpha (BD)",
    "Alpha DVD 2 (Регион)",
    "Игра и 2014!",
    "PCверсия alpha alpha",
    None,
    "",
    '  "Quoted", with\\backslash\tand tab ',
    "cafe\u0301 café 12м² ７x_y 🎁 mp3",
    "line\nbreak\r\nand\rreturn Pro",
    "Alpha DVD 2 (Регион)",
    "#id ID И и РЕ2ГИОНы \U0001d400a ａa " + "long tv " * 900,
    "()*/!+",
]

_HEADER = "sale_date,date_block_num,shop_id,item_id,item_price,item_cnt_day"

_SALES_FILES = {
    "plain.csv": f"{_HEADER}\n02.01.2021,0,1,10,99.5,2\n02.01.2021,0,1,10,99.5,2\n",
    "again.csv": f"{_HEADER}\n02.01.2021,0,1,10,99.5,2\n02.01.2021,0,1,10,99.5,2\n",
    "marked.csv": '\ufeff\r\n"item_cnt_day",note,item_id,shop_id,date_block_num\r\n'
    '"-1.5","a, ""b""", 007 ," 2 ",3\r\n\r\n,,1,1,1\r\n"",x,1,1,1',
    "values.csv": f"{_HEADER}\n"
    + "\n".join(
        [
            "31.02.2021,1,1,1,1e3,1",
            "1.1.2021,1,1,1,.5,-0",
            "01.01.0000,1,1,1,NaN,1",
            "29.02.2024,2147483647,9223372036854775807,1,-1,1",
            ",2147483648,1,1,,1",
            ",1,9223372036854775808,1,,1",
            ",-1,1,1,,x",
            ",1,７,1,,1",
            ",1,1,,,1",
            ",1,1,1\t,,1",
            ",1,1,1,,+1",
            ",1,1,1,,1.",
            ",1,1,1,,NaN",
            _HEADER,
            ",1,1,1,",
            ",1,1,1,,1,",
            ',1,1,1,"1"x,1',
            ',1,1,1, "1",1',
            ',1,1,1,,"1',
            "   ",
        ]
    ),
    "wrong_name.csv": "date_block_num,shop_id,item_id,Item_Cnt_Day\n1,1,1,1\n1,1\n",
    "twice.csv": "date_block_num,shop_id,item_id,item_cnt_day,x,x\n1,1,1,1,1,1\n",
    "open_quote.csv": 'date_block_num,shop_id,item_id,item_cnt_day,"x\n1,1,1,1,1\n',
    "header_only.csv": _HEADER,
    "empty.csv": "",
    "null.csv": None,
}

_ITEM_FILES = {
    "a.csv": 'item_name,item_id,item_category_id\nFirst,1,3\n"Big, ""new"" \\",500, 4 \n,2,\n',
    "Z.csv": "item_id,item_name,item_category_id\n1,Loses to a.csv,9\n3,Игра и 2014!,2\n",
    "b.csv": "\ufeffitem_category_id,item_id,item_name\r\n1, 4 , spaced \r\n2,4,Last line \r\n"
    'x,4,Bad category\r\n1,,No id\r\n1,4,"Cut\r\n,5,\r\n',
    "c.csv": "article,item_name,item_category_id\n1,Wrong header,1\n",
    "d.csv": None,
}

TABLES = {
    "daily_sales": _make_daily_sales(),
    "forecast_pairs": _make_forecast_pairs(),
    "item_catalog": list(
        zip(
            [*range(1, 12), LARGE_ITEM_ID],
            _NAMES,
            [0, 1, 2, 1, None, 1, -1, 2, None, 1, 9, 0],
        )
    ),
    "shops": [(0, 'ТЦ "Один", 1'), (1, None), (2, ""), (7, 'ТЦ "Один", 1'), (8, '\\"')],
    "item_categories": [(0, "Кино"), (1, "Кино"), (2, None), (3, " ")],
    "stop_words": [("и",), ("и",), ("WITH",)],
    "late_sales": _make_late_sales(),
    "sales_files": list(_SALES_FILES.items()),
    "item_files": list(_ITEM_FILES.items()),
}
