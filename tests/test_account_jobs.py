"""Account reports, timelines, post updates, page directories and genre reports."""

import json

import pytest

from parity import data_dir, diff, duck, duck_rows, normalize, spark_rows
from tessella.plans import accounts, post_cells, ratings, sync
from tessella.sources.store import read_published

JOBS = {
    "account_reach_report": (accounts.account_reach_report, accounts.ACCOUNT_REACH_REPORT_SQL),
    "home_timelines": (accounts.home_timelines, accounts.HOME_TIMELINES_SQL),
    "genre_audience_report": (ratings.genre_audience_report, ratings.GENRE_AUDIENCE_REPORT_SQL),
    "post_page_directory": (sync.post_page_directory, sync.POST_PAGE_DIRECTORY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, scale):
    job, sql = JOBS[name]
    got, want = spark_rows(job(spark, data_dir(scale))), duck_rows(duck(data_dir(scale)), sql)
    assert want and got == want, diff(got, want)


def test_a_page_opens_from_the_directory(spark):
    root = data_dir("sf0.001")
    pages = sync.post_page_directory(spark, root, n=7).count()
    for page in (1, 5, pages):
        got = sync.open_post_page(spark, root, page, n=7)
        assert got.collect() == post_cells.post_texts_page(spark, root, offset=(page - 1) * 7, n=7).collect()
    assert sync.open_post_page(spark, root, pages + 1, n=7).count() == 0


def test_stored_times_have_three_zones(spark):
    texts = ["Wed Mar 04 05:06:07 UTC 2026", "Wed Mar 04 05:06:07 EST 2026", "Wed Mar 04 05:06:07 EDT 2026", "Wed Mar 04 05:06:07 CET 2026", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(accounts.stored_time(rows.t).cast("string")).collect()]
    assert got == ["2026-03-04 05:06:07", "2026-03-04 10:06:07", "2026-03-04 09:06:07", None, None, None]


def test_feed_is_applied_to_the_posts(spark, scratch_dir):
    # Posts and feed lines made up for this test.
    def status(i, text, lang="en"):
        return json.dumps({"id": i, "text": text, "user": {"id": 1, "screen_name": "ann", "lang": lang}})

    def notice(i):
        return json.dumps({"delete": {"status": {"id": i}}})

    lines = [status(1, "same"), status(2, "new words"), status(3, "added"), status(4, "never"), notice(4), notice(5), notice(99), status(6, "autre", "fr"), "{broken", status(3, "added")]
    feed = spark.createDataFrame([("a.json", i, line) for i, line in enumerate(lines)] + [("a.txt", 0, notice(1))], "file string, line_no long, line string")
    cells = lambda i, text: [(str(i), "tweet", "text", text), (str(i), "user", "id", "1"), (str(i), "user", "screenname", "ann"), (str(i), "user", "lang", "en")]
    stored = [c for i, t in [(1, "same"), (2, "old words"), (5, "gone"), (6, "stays"), (7, "stays")] for c in cells(i, t)]
    target = f"{scratch_dir}/synced"
    ddl = "row_id string, family string, qualifier string, value string"
    changes = sync.sync_posts(spark.createDataFrame(stored, ddl), feed, target)
    assert spark_rows(changes) == normalize([("1", "unchanged", 4), ("2", "changed", 4), ("3", "added", 4), ("5", "deleted", 0)])
    after = read_published(spark, target)
    want = [c for i, t in [(1, "same"), (2, "new words"), (3, "added"), (6, "stays"), (7, "stays")] for c in cells(i, t)]
    assert spark_rows(after) == normalize(want)
    again = sync.sync_posts(after, feed, f"{target}-again")
    assert {r.change for r in again.collect()} == {"unchanged"} and again.count() == 3
