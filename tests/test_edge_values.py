"""Values that loaders, streams and operators must not lose, invent or change; all input is made up."""

from __future__ import annotations

import math
import shutil

import pytest
from pyspark.sql import functions as F
from starmart.operators.sequence import scan, sorted_slices
from starmart.plans.estimates import approx_listeners_per_song
from starmart.plans.quality import late_lines
from starmart.sources import json_records as jr


@pytest.mark.parametrize(
    ("text", "good"),
    [
        ('{"page":"NextSong"}', True),
        (' {"page":"a ] b"} ', True),
        ('{"page":"NextSong"}]junk', False),
        ('{"page":"NextSong"},1]', False),
        ('{"a":1} {"a":2}', False),
        ('{"a":1},{"a":2}', False),
        ('{"a":', False),
        ("[1]", False),
        ("", False),
    ],
)
def test_only_one_complete_object_is_a_line(spark, text, good):
    df = spark.createDataFrame([(text,)], "body string")
    assert jr.with_object(df, "body").first()[jr.IS_OBJECT] is good
    assert df.select(jr.parse_single_object(F.col("body"))[1]).first()[0] is good or text == "[1]"


def test_empty_user_is_a_listener(spark):
    fact = spark.createDataFrame([("s1", ""), ("s1", ""), ("s2", ""), ("s2", "7"), ("s3", None)], "song_id string, user_id string")
    assert {r[0]: r[1] for r in approx_listeners_per_song(fact).collect()} == {"s1": 1, "s2": 2, "s3": 0}


def test_numbering_leaves_other_columns_alone(spark):
    big = 2**53 + 1
    rows = spark.createDataFrame([("u", 1, float("nan"), big), ("u", 2, None, None), ("v", 3, 1.5, big)], "g string, t int, x double, n long")
    found = {r.t: r for r in scan(sorted_slices(rows, ["g"], [F.col("t").desc()]), ["g"], row_number="k").collect()}
    assert math.isnan(found[1].x) and found[2].x is None and found[2].n is None
    assert found[1].n == found[3].n == big
    assert [found[t].k for t in (1, 2, 3)] == [2, 1, 1]


def test_any_64_bit_time_has_an_exact_lag(spark):
    rows = [("log_data/1970/01/1970-01-03-events-00.json", k, f'{{"ts":{ts}}}') for k, ts in enumerate((-(2**63), 2**63 - 1, 2**63, 86_400_000, 0, -1))]
    found = late_lines(spark.createDataFrame(rows, "file_path string, line_no int, body string")).first()
    assert (found.lines, found.timed, found.late) == (6, 5, 4)
    assert found.max_late_days == 2 - (-(2**63) // 86_400_000)
