"""Returns settled against sales, on small rows made for the test."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from tallyspark.operators.settlement import settle_returns

SALES = (
    "customer_id long, stock_code string, invoice_no string, invoice_date timestamp_ntz, invoice_month string, "
    "quantity long, unit_price decimal(18,4), is_return boolean"
)


def sale(day, invoice_no, quantity, price=1, code="10001", customer=1):
    date = dt.datetime(2010, 1, 1) + dt.timedelta(days=day)
    return customer, code, invoice_no, date, f"{date:%Y-%m}", quantity, Decimal(price), quantity < 0


def settled(spark, rows):
    found = settle_returns(spark.createDataFrame(rows, SALES)).collect()
    return {(row.return_invoice_no, row.customer_id, row.stock_code, row.sale_invoice_no): (row.units, row.sale_value) for row in found}


def test_units_are_taken_back_once_and_latest_first(spark):
    rows = [
        sale(0, "1", 5, 2), sale(40, "2", 3, 3), sale(41, "C3", -4), sale(80, "C4", -6), sale(90, "5", 9),
        # A line without a code is no sale of the same product.
        sale(0, "6", 5, code=None), sale(1, "C7", -5, code=None),
    ]
    assert settled(spark, rows) == {
        ("C3", 1, "10001", "2"): (3, 9),
        ("C3", 1, "10001", "1"): (1, 2),
        ("C4", 1, "10001", "1"): (4, 8),
        ("C4", 1, "10001", None): (2, None),
        ("C7", 1, None, None): (5, None),
    }
    assert settled(spark, []) == {}


def test_settling_month_by_month_equals_one_pass(spark):
    draw = random.Random(5)
    rows = []
    for number in range(600):
        quantity = draw.choice([1, 2, 3, 8, -1, -2, -9])
        rows.append(sale(draw.randrange(300), f"{number:04}", quantity, draw.randint(1, 9), draw.choice("abc"), draw.randint(1, 3)))
    expected, piles = Counter(), {}
    for customer, code, invoice_no, *_, quantity, price, is_return in sorted(rows, key=lambda row: (row[3], row[7], row[2])):
        pile = piles.setdefault((customer, code), [])
        if not is_return:
            pile += [invoice_no] * quantity
            continue
        for _ in range(-quantity):
            expected[invoice_no, customer, code, pile.pop() if pile else None] += 1
    assert {key: units for key, (units, _) in settled(spark, rows).items()} == expected
