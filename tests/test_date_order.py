"""Day-month order of dates, compared with trying every combination."""

import datetime as dt
import itertools
import random

import pytest

from clinigrid.operators.date_order import block_paths, chain_blocks, resolve_ambiguous_dates


def brute_force(dates):
    """Choices (1 = swapped) with least travel, then fewest swaps, then the earliest date kept."""
    options = [[d] if not s else [d, s] for d, s in dates]
    best = min((sum(abs((options[k][c] - options[k - 1][p]).days) for k, (p, c) in enumerate(zip(choice, choice[1:]), 1)), sum(choice), choice)
               for choice in itertools.product(*[range(len(o)) for o in options]))
    return list(best[2])


def readings(day):
    swapped = dt.date(day.year, day.day, day.month) if day.day <= 12 and day.day != day.month else None
    return day, swapped


@pytest.mark.parametrize("block", [500, 3])
def test_sheets_match_brute_force(spark, block):
    pick, rows, expected = random.Random(2), [], {}
    for sheet in range(40):
        start, dates = dt.date(2020, pick.randint(1, 12), 1), []
        for k in range(pick.randint(1, 9)):
            start += dt.timedelta(days=pick.choice([0, 1, 3, 40]))
            wrong = start.day <= 12 and pick.random() < 0.4
            dates.append(dt.date(start.year, start.day, start.month) if wrong else start)
        if sheet % 5 == 0:
            dates += [dt.date(2021, 3, 4), dt.date(2021, 4, 3)] * 2  # ties
        for k, (day, choice) in enumerate(zip(dates, brute_force([readings(d) for d in dates]))):
            rows.append(("w", sheet, 10 + 2 * k, day.strftime(pick.choice(["%d-%m-%Y", "%d/%m/%Y 08:30", "%d-%m-%y"]))))
            read = readings(day)[choice]
            expected["w", sheet, 10 + 2 * k] = (read, bool(choice))
        rows.append(("w", sheet, 99, "pendiente"))
    rows += [("x", 0, 7, "2020-05-06"), ("x", 0, 8, "05-06-2020"), ("x", 0, 9, "2020-05-07")]  # a year in front fixes a date
    expected |= {("x", 0, 7): (dt.date(2020, 5, 6), False), ("x", 0, 8): (dt.date(2020, 5, 6), True), ("x", 0, 9): (dt.date(2020, 5, 7), False)}
    found = resolve_ambiguous_dates(spark.createDataFrame(rows, "workbook string, sheet_idx long, row_idx long, fecha_raw string"), block).collect()
    assert {tuple(r[:3]): (r["FECHA"].date(), r["swapped"]) for r in found} == expected and len(found) == len(expected)
    assert all((r["FECHA"].hour, r["FECHA"].minute) == ((8, 30) if ":" in r["fecha_raw"] else (0, 0)) for r in found)


def test_blocks_of_one_sheet_join_up():
    pick = random.Random(4)
    for _ in range(200):
        kept = [pick.randint(0, 60) for _ in range(10)]
        swapped = [pick.choice([None, d + pick.choice([-30, 5, 90])]) for d in kept]
        size = pick.randint(1, 5)
        blocks = [block_paths(kept[k:k + size], swapped[k:k + size]) for k in range(0, 10, size)]
        whole = min(block_paths(kept, swapped), key=lambda p: (p["days"], p["swaps"], p["choices"]))
        assert "".join(b[k]["choices"] for b, k in zip(blocks, chain_blocks(blocks))) == whole["choices"]


def test_no_dates(spark):
    log = spark.createDataFrame([("w", 1, 8, "s/f")], "workbook string, sheet_idx long, row_idx long, fecha_raw string")
    assert not resolve_ambiguous_dates(log).collect()
