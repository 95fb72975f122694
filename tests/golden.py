"""A small hand-worked shop: four feeds whose every report value was worked out by hand.

The rows are made up for the tests.  An empty field stands for NULL.
"""

from basketry.operators.facts import OrderModel
from basketry.sources.feeds import CUSTOMERS, ITEMS, ORDERS, RETURNS, Feeds

ORDERS_CSV = """\
o1,c1,01/01/2024,shipped,100,10
o1,c1,01/01/2024,shipped,100.0,10
o2,c1,2024-01-08,shipped,200,
o3,c2,15/01/2024,shipped,300,0
o4,c3,02/03/2024,cancelled,-50,0
o5,,2024-01-05,shipped,70,0
o6,c2,n/a,shipped,oops,5
o7,c9,2024-02-10,shipped,50,0
o8,c3,2024-03-01,pending,40,0"""

CUSTOMERS_CSV = """\
c1,2023-01-01,Chile,GOLD,a
c2,02/01/2023,Chile,Silver,b
c3,25/03/2023,Peru,gold,c"""

ITEMS_CSV = """\
i1,o1,p1,1,60,tech
i2,o1,p2,2,20,books
i3,o2,p1,1,200,tech
i4,o3,p2,3,100,books
i5,o4,p3,1,50,toys
i6,o5,p1,1,70,tech
i7,o6,p1,many,10,tech
i8,o7,p1,1,50,tech
i9,o99,p1,1,5,tech"""

RETURNS_CSV = """\
r1,o1,2024-01-10,damaged,95
r2,o1,2024-01-11,late,5
r3,o3,2024-01-20,damaged,tbd
r4,o99,2024-01-21,late,10"""


def _rows(text):
    return [tuple(v if v != "" else None for v in line.split(",")) for line in text.splitlines()]


def golden_feeds(spark) -> Feeds:
    return Feeds(
        spark.createDataFrame(_rows(ORDERS_CSV), ORDERS.raw_schema),
        spark.createDataFrame(_rows(CUSTOMERS_CSV), CUSTOMERS.raw_schema),
        spark.createDataFrame(_rows(ITEMS_CSV), ITEMS.raw_schema),
        spark.createDataFrame(_rows(RETURNS_CSV), RETURNS.raw_schema),
    )


def golden_model(spark) -> OrderModel:
    return OrderModel(golden_feeds(spark))
