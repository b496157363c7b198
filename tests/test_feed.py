"""Raw-line classification and parsing, deletion notices, validation rules and
first arrivals, on made-up feed lines and rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from postlens import schemas
from postlens.operators.posts import first_arrivals, quarantine_reasons
from postlens.sources import feed

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Made-up feed lines: statuses, notices, blanks and junk.
STATUS = ('{"created_at":"Wed Mar 04 10:12:33 +0000 2026","id":11,"text":"Caf\\u00e9 \\ud83d\\ude00 ok",'
          '"lang":"en","user":{"id":7},"place":{"full_name":"Porto, Portugal","country":"Portugal"},'
          '"geo":{"type":"Point","coordinates":[41.25,-8.5]}}')
LINES = [
    (1, STATUS),
    (2, '{"id":12,"user":{"id":8},"text":"no time"}'),
    (3, '{"delete":{"status":{"id":11,"id_str":"11"}}}'),
    (4, '{"limit":{"track":5}}'),
    (5, ""),
    (6, " \r"),
    (7, '{"created_at":"Wed Mar 04 10:12:33 +0000 2026","id":13,"user":{"id'),
    (8, "oops"),
    (9, '{"id":"14","user":{"id":9}}'),
    (10, '{"id":15,"user":null}'),
    (11, STATUS),
    (12, '{"id":16,"user":{"id":1},"created_at":"not a time","geo":null,"place":null}'),
]


def _lines(spark):
    return spark.createDataFrame([(i, T0, v) for i, v in LINES], schemas.STATUS_JSON)


def test_every_line_lands_once(spark):
    kinds = {r.line_id: r.kind for r in feed.classify_lines(_lines(spark)).collect()}
    assert kinds == {1: "status", 2: "status", 3: "notice", 4: "notice", 5: "blank", 6: "blank", 7: "junk",
                     8: "junk", 9: "junk", 10: "junk", 11: "status", 12: "status"}


def test_status_fields(spark):
    rows = {r.line_id: r for r in feed.flat_statuses(feed.classify_lines(_lines(spark))).collect()}
    r = rows[1]
    assert (r.post_id, r.user_id, r.lang, r.text) == (11, 7, "en", "Café 😀 ok")
    assert r.created_at == dt.datetime(2026, 3, 4, 10, 12, 33)
    assert (r.place_name, r.country, r.latitude, r.longitude) == ("Porto, Portugal", "Portugal", 41.25, -8.5)
    assert rows[2].created_at is None and rows[2].lang is None and rows[2].place_name is None
    assert rows[12].created_at is None and rows[12].latitude is None
    assert rows[11].post_id == 11  # re-delivered lines stay repeated


def test_delete_notices_remove_posts_wherever_they_fall(spark):
    classified = feed.classify_lines(_lines(spark))
    kept = {r.post_id: r for r in feed.undeleted_first_lines(classified, ("user_id", "text")).collect()}
    assert set(kept) == {12, 16}
    assert kept[12].text == "no time"
    without_notices = feed.classify_lines(_lines(spark).where(~F.col("value").contains("delete")))
    assert {r.post_id for r in feed.undeleted_first_lines(without_notices, ("text",)).collect()} == {11, 12, 16}


def _rows(spark, data):
    return spark.createDataFrame(data, schemas.STATUSES)


def test_quarantine_rules(spark):
    rows = _rows(spark, [
        (1, T0, T0, 1, "en", None, None, None, None, None),
        (2, T0, T0, 1, "en", "x", None, None, 10.0, None),
        (3, T0, T0, 1, "en", "x", None, None, 91.0, 0.0),
        (4, T0, T0, 1, "en", "x", None, None, None, None),
        (5, T0, T0, 1, "en", None, None, None, None, 200.0),
    ])
    got = {r.post_id: r.reasons for r in quarantine_reasons(rows).collect()}
    assert got == {1: ["null_text"], 2: ["half_point"], 3: ["point_out_of_range"], 4: [],
                   5: ["null_text", "half_point", "point_out_of_range"]}


def test_first_arrivals(spark):
    later = T0 + dt.timedelta(hours=5)
    rows = _rows(spark, [
        (1, T0, later, 1, "en", "a", None, None, None, None),
        (1, T0, T0, 1, "en", "a", None, None, None, None),
        (1, T0, T0, 1, "en", "a", None, None, None, None),
        (2, T0, later, 2, None, None, None, None, None, None),
    ])
    out = {r.post_id: r for r in first_arrivals(rows).collect()}
    assert len(out) == 2
    assert out[1].received_at == T0
    assert first_arrivals(rows).columns == rows.columns
    assert out[2].lang is None
    assert first_arrivals(rows).where(F.col("post_id") == 1).count() == 1


def test_validation_writes_clean_and_quarantine_sides(spark, scratch_dir, odd):
    import os

    from postlens.plans.feed import quarantine_statuses, read_validated
    from postlens.sources.tables import read_statuses

    out = os.path.join(scratch_dir, "validated")
    failed = quarantine_statuses(spark, odd, out)
    clean = read_validated(spark, out, "valid")
    statuses = read_statuses(spark, odd)
    assert clean.columns == statuses.columns
    failed_rows = failed.select("post_id", "received_at").distinct().count()
    assert clean.count() + quarantine_reasons(statuses).where(F.size("reasons") > 0).count() == statuses.count()
    assert failed_rows <= failed.count()
