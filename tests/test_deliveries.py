"""Bad prints and adjustment seams on small deliveries made up for the test."""

from __future__ import annotations

import datetime as dt
import math

from barwise.plans import deliveries
from barwise.sources.raw_bars import RAW_COLUMNS

SCHEMA = ("fetch_id long, ticker string, bar_date date, open double, high double, low double, close double, "
          "adj_close double, volume long, fetched_at timestamp")


def delivery(fetch, day, close, adjustment=1.0, high=None):
    """One delivered bar; later downloads have larger numbers."""
    high = high or close * 1.1
    return (fetch, "0700", dt.date(2024, 1, day), close, high, high * 0.8, close, close * adjustment, 100, dt.datetime(2024, 2, fetch))


def frame(spark, rows):
    assert len(RAW_COLUMNS) == len(rows[0])
    return spark.createDataFrame(rows, SCHEMA)


def test_a_bad_print_names_the_sound_delivery_that_replaces_it(spark, tmp_path):
    rows = [delivery(1, 2, 10.0), delivery(2, 2, 10.1), delivery(3, 2, 1000.0, high=11.0), delivery(3, 2, 1000.0, high=11.0),
            delivery(3, 3, 0.1, high=11.0), delivery(3, 4, 12.0, high=11.0)]
    frame(spark, rows).write.parquet(f"{tmp_path}/raw_bars.parquet")
    found = {r.bar_date.day: r for r in deliveries.quarantine_bad_prints(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert {d: (r.fetch_id, r.was_kept, r.replacement_fetch_id) for d, r in found.items()} == {2: (3, True, 2), 3: (3, True, None)}
    clean = {r.date.day: r.close for r in spark.read.parquet(f"{tmp_path}/out/bars").collect()}
    assert clean == {2: 10.1, 4: 11.0}


def test_an_adjustment_of_one_download_changes_no_linked_return(spark):
    def history(adjustment):
        rows = [delivery(1, d, 10.0 + d, 0.5) for d in (2, 3, 4)] + [delivery(2, d, 10.0 + d, adjustment) for d in (4, 5)]
        rows.append(delivery(3, 8, 20.0))
        return {r.date.day: r for r in deliveries.seam_free_bars(frame(spark, rows)).collect()}

    plain, rescaled = history(1.0), history(3.0)
    assert {d: r.linked for d, r in plain.items()} == {2: None, 3: True, 4: True, 5: True, 8: False}
    for day in (3, 4, 5):
        assert math.isclose(plain[day].return_1d, math.log((10 + day) / (9 + day)))
        assert math.isclose(plain[day].return_1d, rescaled[day].return_1d)
    assert plain[8].close == 20.0 and math.isclose(plain[4].close / plain[2].close, 14 / 12)
