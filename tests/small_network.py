"""Five synthetic dealers whose April 2017 results can be calculated by hand."""

from tests.builders import make_sale

SMALL_NETWORK = {
    "part_catalog": [
        ("P1", "Brakes", None, None),
        ("P2", "Filters", None, None),
        ("P2", "Filters", None, None),
        ("W1", "Winter TIRES", None, None),
        ("X1", None, None, None),
    ],
    "dealer_entity": [
        ("A", "Alder", "North", None),
        ("B", "Birch", "North", None),
        ("C", "Cedar", "North", None),
        ("D", "Damson", "South", None),
        ("E", "Elm", "North", "2018-01-31"),
    ],
    "dealer_objectives": [
        (dealer, "201704", "1000", "10", "20", "30") for dealer in "ABCD"
    ],
    "dealer_penetration": [
        (" A ", "04 2017", "0.80"),
        ("B", "04 2017", "0.70"),
        ("C", "04 2017", "0.30"),
        ("D", "04 2017", "0.50"),
        ("E", "04 2017", "0.99"),
    ],
    "sales_ledger": [
        make_sale("A", "P1", "2017-04-30", 1000),
        make_sale("A", "P2", "2017-04-30", 500),
        make_sale("A", "W1", "2017-04-30", 400, 20),
        make_sale("B", "P1", "2017-04-30", 950, 2),
        make_sale("B", "X1", "2017-04-30", 50),
        make_sale("C", "P1", "2017-04-30", 1100),
        make_sale("C", "W1", "2017-04-30", 100, 30),
        make_sale("D", "W1", "2017-04-30", 300, 10),
        make_sale("E", "P1", "2017-04-30", 5000),
        make_sale("A", "P1", "2016-04-01", 1000),
        make_sale("B", "P1", "2016-04-01", 1000),
        make_sale("D", "P1", "2016-04-01", 0),
    ],
}
