import json
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import functions as F

from meteoflow.plans import ingest, reports
from meteoflow.session import work_dir
from meteoflow.sources.tables import Tables
from meteoflow.streaming import ingest as S
from meteoflow.streaming import late, listings


def test_stream_equals_batch_across_restart_and_replay(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    rows = S.landing_zone_rows(t.landed_files, t.reading_rows)
    polls = sorted(r["poll"] for r in rows.select("poll").distinct().collect())
    half = polls[len(polls) // 2]
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    registry = f"{small_dir}/station_registry.parquet"

    S.write_landing_zone(rows.where(F.col("poll") < half), landing)
    S.start_hourly_stream(spark, landing, registry, out, ckpt, max_files_per_trigger=20).awaitTermination()
    # restart on the same checkpoint after more polls landed, and one poll landing a second time
    S.write_landing_zone(rows.where(F.col("poll") >= half), landing)
    S.write_landing_zone(rows.where(F.col("poll") == polls[0]), str(tmp_path / "replay"))
    S.start_hourly_stream(spark, landing, registry, out, ckpt, max_files_per_trigger=20).awaitTermination()
    S.start_hourly_stream(spark, str(tmp_path / "replay"), registry, out, str(tmp_path / "ckpt2")).awaitTermination()

    got = {tuple(r) for r in S.stream_points(spark, out).collect()}
    want = {tuple(r) for r in ingest.hourly_backlog_replay(spark, small_dir).collect()}
    assert got == want
    q = S.stream_quarantine(spark, out)
    assert q.count() == q.select("file_id").distinct().count()
    loaded = S.read_ledger(spark, out + "/landings").where("reason IS NULL").select("file_id")
    assert q.join(loaded, "file_id").count() == 0


def released(spark, out):
    return {tuple(r) for r in late.late_readings(spark, out).collect()}


def test_late_readings_are_released_in_any_order_and_across_restarts(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("landed_files", "reading_rows"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    plain = lambda v: v.replace(tzinfo=None) if isinstance(v, datetime) else v
    want = {tuple(map(plain, r)) for r in con.execute(late.LATE_READINGS_SQL).fetchall()}
    per_station = {r.wsi: r.n_late for r in reports.late_reading_report(spark, small_dir).collect()}
    assert want and Counter(r[0] for r in want) == per_station

    work_dir(spark)
    rows = S.landing_zone_rows(t.landed_files, t.reading_rows).checkpoint()
    half = rows.selectExpr("percentile(unix_seconds(as_of), 0.5)").first()[0]
    parts = [rows.where(F.unix_seconds("as_of") < half), rows.where(F.unix_seconds("as_of") >= half)]
    for name, order in (("forward", parts), ("backward", parts[::-1])):
        landing, out, ckpt = (str(tmp_path / name / x) for x in ("landing", "out", "ckpt"))
        for part in order:
            S.write_landing_zone(part, landing)
            late.start_late_stream(spark, landing, out, ckpt).awaitTermination()
        assert released(spark, out) == want
    late.start_late_stream(spark, landing, out, str(tmp_path / "again")).awaitTermination()  # all of it a second time
    assert released(spark, out) == want


def test_a_released_reading_is_taken_back_when_its_own_run_turns_up(spark, tmp_path):
    # landings made up for the test: one reading, held by a later poll first and by its own poll afterwards
    own, later = datetime(2024, 5, 1, 11, 30), datetime(2024, 5, 1, 13, 30)
    landing, out, ckpt = (str(tmp_path / x) for x in ("landing", "out", "ckpt"))
    text = '["A-1","T","2024-05-01T10:20:00Z",5.5,"",0.0]'
    for i, (poll, found) in enumerate([(later, {("A-1", "T", datetime(2024, 5, 1, 10, 20), own, later, 5.5)}), (own, set())], 1):
        files = spark.createDataFrame([(i, "10min/now", "10m-A-1-20240501.json", "u", poll, poll, 200, 9, "H")],
                                      "file_id long, folder string, file_name string, url string, as_of timestamp, fetched_at timestamp, status int, n_bytes long, header string")
        S.write_landing_zone(S.landing_zone_rows(files, spark.createDataFrame([(i, 0, text)], "file_id long, row_pos int, row_json string")), landing)
        late.start_late_stream(spark, landing, out, ckpt).awaitTermination()
        assert released(spark, out) == found


def test_listed_files_are_fetched_until_good_and_landed_once(spark, tmp_path):
    # pages and replies made up for the test
    site = "https://service.example/10min/202404/"
    name = lambda i: f"10m-A-{i}-202404.json"
    page = lambda i, day, files, status=200: (i, site, datetime(2024, 5, day), status, "\n".join(f'<a href="{f}">{f}</a>' for f in files))
    body = lambda n: json.dumps({"data": {"data": {"header": "H", "values": [["A", "T", "2024-04-01T00:00:00Z", 1.5, "", 0.0]] * n}}})
    reply = lambda i, f, hour, status, text: (i, "10min/202404", name(f), site + name(f), datetime(2024, 5, 1, hour), status, text)
    replies = spark.createDataFrame([
        reply(1, 1, 1, 503, None), reply(2, 1, 2, 200, body(3)[:-4]), reply(3, 1, 3, 200, body(3)), reply(4, 1, 4, 200, body(9)),
        reply(5, 2, 1, 200, body(2)), reply(6, 3, 1, 200, ""), reply(7, 9, 1, 200, body(1)),
    ], "file_id long, folder string, file_name string, url string, fetched_at timestamp, status int, body string")
    asked = []

    def service(urls):
        asked.append(sorted(r.url for r in urls.collect()))
        return replies.join(urls, "url", "left_semi")

    pages, out, ckpt = (str(tmp_path / x) for x in ("pages", "out", "ckpt"))
    days = [[page(1, 3, [name(1), "readme.txt"]), page(2, 1, [name(9)], 500)], [page(3, 2, [name(1), name(2), name(3)]), page(4, 4, [name(4), name(2)])]]
    for new in days:
        spark.createDataFrame(new, listings.PAGE_SCHEMA).coalesce(1).write.mode("append").parquet(pages)
        listings.follow_listings(spark, pages, service, out, ckpt).awaitTermination()
    listings.process_pages(spark, spark.createDataFrame(days[1], listings.PAGE_SCHEMA), service, out)  # a batch that runs again
    assert asked == [[site + name(1)], [site + name(i) for i in (2, 3, 4)], [site + name(i) for i in (3, 4)]]
    found = {(r.url[len(site):], r.first_listed_at.day, r.n_fetches, r.file_id, r.n_rows) for r in listings.offered_files(spark, out).collect()}
    assert found == {(name(1), 2, 3, 3, 3), (name(2), 2, 1, 5, 2), (name(3), 2, 1, None, None), (name(4), 4, 0, None, None)}
    assert {(r.file_id, r.reason) for r in listings.bad_replies(spark, out).collect()} == {(1, "http_status"), (2, "truncated"), (6, "empty")}
    assert spark.read.parquet(f"{out}/reading_rows.parquet").count() == 5
