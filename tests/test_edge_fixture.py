"""A hand-made star schema whose rows sit on every boundary the rules define.

Unmatched and NULL keys, undated lines, a NULL last name, repeated product
names, cost and age on band limits, a zero and a negative total.  Expected
values are worked out by hand from the definitions.
"""

from __future__ import annotations

import datetime as dt

import pytest

from salescope.operators import explore, measures, trends
from salescope.sources.tables import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES

AS_OF = dt.date(2025, 1, 15)
D = dt.date.fromisoformat


def _frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def star(spark):
    customers = _frame(
        spark,
        DIM_CUSTOMERS,
        [
            dict(customer_key=1, customer_id=101, customer_number="C1", first_name="Ana", last_name="Lee", country="US", gender="Female", birthdate=D("2005-12-31")),
            dict(customer_key=2, customer_id=102, customer_number="C2", first_name="Bo", last_name=None, country="US", gender="Male", birthdate=D("1975-06-01")),
            dict(customer_key=3, customer_id=103, customer_number="C3", first_name="Cy", last_name="Ng", country="DE", gender="n/a", birthdate=None),
            dict(customer_key=4, customer_id=104, customer_number="C4", first_name="Di", last_name="Ox", country=None, gender="Female", birthdate=D("2006-01-01")),
            dict(customer_key=5, customer_id=105, customer_number="C5", first_name="Ed", last_name="Py", country="DE", gender="Male", birthdate=D("1990-03-03")),
            dict(customer_key=6, customer_id=106, customer_number="C6", first_name="Fa", last_name="Qu", country="FR", gender="Female", birthdate=D("1980-01-01")),
        ],
    )
    products = _frame(
        spark,
        DIM_PRODUCTS,
        [
            dict(product_key=10, product_name="Alpha", category="Bikes", subcategory="Road", cost=99),
            dict(product_key=11, product_name="Beta", category="Bikes", subcategory="Road", cost=100),
            dict(product_key=12, product_name="Gamma", category="Parts", subcategory="Forks", cost=500),
            dict(product_key=13, product_name="Gamma", category="Parts", subcategory="Forks", cost=1000),
            dict(product_key=14, product_name="Delta", category=None, subcategory=None, cost=1001),
            dict(product_key=15, product_name="Omega", category="Parts", subcategory="Chains", cost=None),
        ],
    )
    lines = [
        ("1", 10, 1, "2022-01-31", 3000, 1, 3000),
        ("1", 11, 1, "2022-01-31", 1001, 1, 1001),
        ("2", 10, 1, "2023-01-01", 1000, 2, 500),
        ("3", 12, 2, "2022-03-10", 2400, 1, 2400),
        ("4", 13, 2, "2024-03-10", 2600, 1, 2600),
        ("5", 11, 2, None, 7, 1, 7),
        ("6", 14, 3, "2023-01-20", 0, 1, 0),
        ("7", 99, 4, "2023-06-05", 44, 2, 22),
        ("8", 10, 77, "2024-03-01", 10, 1, 10),
        ("9", 10, 88, "2024-05-02", -17, 1, -17),
        ("10", 11, 6, None, 20, 1, 20),
    ]
    loaded = dt.datetime(2025, 1, 1)
    sales = _frame(
        spark,
        FACT_SALES,
        [
            dict(order_number=o, product_key=p, customer_key=c, order_date=D(d) if d else None, sales_amount=s, quantity=q, price=pr, loaded_at=loaded)
            for o, p, c, d, s, q, pr in lines
        ],
    )
    return sales, customers, products


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_date_range_and_headline_measures(star):
    sales, customers, products = star
    assert rows(explore.order_date_range(sales)) == [(D("2022-01-31"), D("2024-05-02"), 28)]
    assert rows(measures.total_sales(sales)) == [(10065,)]
    assert rows(measures.total_quantity(sales)) == [(13,)]
    assert rows(measures.average_price(sales)) == [(867,)]
    assert rows(measures.total_orders(sales)) == [(10,)]
    assert rows(measures.products_sold(sales)) == [(6,)]
    assert rows(measures.ordering_customers(sales)) == [(7,)]


def test_catalogue_breakdowns(star):
    _, _, products = star
    assert sorted(rows(measures.products_by_category(products)), key=str) == sorted([("Parts", 3), ("Bikes", 2), (None, 1)], key=str)
    assert rows(measures.avg_cost_by_category(products)) == [(None, 1001), ("Parts", 750), ("Bikes", 99)]


def test_breakdowns_over_lines(star):
    sales, customers, products = star
    assert rows(measures.margin_by_category(sales, products)) == [("Bikes", 3825), ("Parts", 3500), (None, -1001)]
    by_customer = {r[0]: r[3] for r in rows(measures.revenue_by_customer(sales, customers))}
    assert by_customer == {2: 5007, 1: 5001, 4: 44, 6: 20, 3: 0, None: -7}
    items = dict(rows(measures.items_by_country(sales, customers)))
    assert items == {"US": 7, None: 4, "DE": 1, "FR": 1}


def test_yearly_and_monthly_series(star):
    sales, _, _ = star
    assert rows(trends.sales_by_year(sales)) == [(2022, 6401, 2, 3), (2023, 1044, 3, 5), (2024, 2593, 3, 3)]
    assert rows(trends.peak_monthly_sales(sales)) == [(4001,)]
    months = [D(m) for m in ("2022-01-01", "2022-03-01", "2023-01-01", "2023-06-01", "2024-03-01", "2024-05-01")]
    assert rows(trends.sales_by_month(sales)) == list(zip(months, [4001, 2400, 1000, 44, 2610, -17], [1, 1, 2, 1, 2, 1], [2, 1, 3, 2, 2, 1]))
    assert rows(trends.running_sales(sales)) == list(zip(months, [4001, 2400, 1000, 44, 2610, -17], [4001, 6401, 7401, 7445, 10055, 10038]))
    assert [r[2] for r in rows(trends.running_sales_ytd(sales))] == [4001, 6401, 1000, 1044, 2610, 2593]
    avg = rows(trends.running_avg_price(sales))
    assert [(r[3], r[4]) for r in avg] == [(2000, 2000), (2400, 2200), (250, 1550), (22, 1168), (1305, 1195), (-17, 993)]


def test_year_over_year(star):
    sales, _, products = star
    expected = [
        (2023, None, 44, 44, 0, "Average", None, None, "No_change"),
        (2022, "Alpha", 3000, 1331, 1669, "Above Average", None, None, "No_change"),
        (2023, "Alpha", 1000, 1331, -331, "Below Average", 3000, -2000, "Decrease"),
        (2024, "Alpha", -7, 1331, -1338, "Below Average", 1000, -1007, "Decrease"),
        (2022, "Beta", 1001, 1001, 0, "Average", None, None, "No_change"),
        (2023, "Delta", 0, 0, 0, "Average", None, None, "No_change"),
        (2022, "Gamma", 2400, 2500, -100, "Below Average", None, None, "No_change"),
        (2024, "Gamma", 2600, 2500, 100, "Above Average", 2400, 200, "Increase"),
    ]
    assert rows(trends.product_yoy(sales, products)) == expected


def test_shipping_performance(spark):
    rows = [
        # order, shipped, due: on time, late, not shipped, late repeat of the same order, undated
        dict(order_number="A", order_date=D("2024-01-05"), shipping_date=D("2024-01-10"), due_date=D("2024-01-20")),
        dict(order_number="B", order_date=D("2024-01-06"), shipping_date=D("2024-01-30"), due_date=D("2024-01-20")),
        dict(order_number="C", order_date=D("2024-01-31"), shipping_date=None, due_date=D("2024-02-10")),
        dict(order_number="B", order_date=D("2024-01-06"), shipping_date=D("2024-01-30"), due_date=D("2024-01-20")),
        dict(order_number="D", order_date=D("2024-02-01"), shipping_date=D("2024-02-01"), due_date=None),
        dict(order_number="E", order_date=None, shipping_date=None, due_date=None),
    ]
    sales = _frame(spark, FACT_SALES, rows)
    got = [tuple(r) for r in trends.shipping_performance_by_month(sales).collect()]
    assert got == [
        (D("2024-01-01"), 4, 3, (5 + 24 + 24) / 3, 24, 2, 1),
        (D("2024-02-01"), 1, 1, 0.0, 0, 0, 0),
    ]
