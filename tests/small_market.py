"""Hand-checkable sales data with ties, a gap, zero-sales years, a null share and a resent row."""

# (year, month, make, quantity, pct); the resent row also has its hours since the first load.
ROWS = [
    (2014, 1, "Alpha", 60, 60.0),
    (2014, 1, "Beta", 40, 40.0),
    (2014, 1, "Zero", 0, 0.0),
    (2015, 1, "Alpha", 30, 37.5),
    (2015, 1, "Beta", 50, 62.5),
    (2015, 2, "Alpha", 20, 40.0),
    (2015, 2, "Nova", 20, 40.0),
    (2015, 2, "Zero", 10, 20.0),
    (2016, 1, "Alpha", 40, 50.0),
    (2016, 1, "Nova", 40, 50.0),
    (2017, 1, "Beta", 10, None),
    (2017, 1, "Nova", 40, 80.0),
    (2018, 1, "Zero", 0, 0.0),
    (2016, 1, "Alpha", 20, 25.0, 24),
]
