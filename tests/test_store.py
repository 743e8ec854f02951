from datetime import datetime, timezone


from meteoflow.plans import ingest, pipelines
from meteoflow.sinks.store import PointStore
from meteoflow.sinks.tables import send_batches


def _utc(*a):
    return datetime(*a, tzinfo=timezone.utc)


def _rows(store):
    return sorted((r["cadence"], r["element"], r["gh_id"], r["ts"].isoformat(), r["value"]) for r in store.read().collect())


def test_upsert_is_idempotent_and_last_write_wins(spark, tmp_path):
    store = PointStore(spark, str(tmp_path / "store"))
    schema = "cadence string, element string, gh_id string, ts timestamp, value double"
    first = spark.createDataFrame([("10M", "T", "A1", _utc(2024, 1, 15, 10), 1.0), ("10M", "T", "A1", _utc(2024, 1, 20), 2.0)], schema)
    store.upsert(first)
    store.upsert(first)
    assert len(_rows(store)) == 2
    second = spark.createDataFrame([("10M", "T", "A1", _utc(2024, 1, 15, 10), 5.0), ("10M", "T", "A1", _utc(2024, 2, 1), 3.0)], schema)
    store.upsert(second)
    got = _rows(store)
    assert len(got) == 3
    assert ("10M", "T", "A1", "2024-01-15T10:00:00", 5.0) in got
    assert ("10M", "T", "A1", "2024-01-20T00:00:00", 2.0) in got


def test_replace_month_clears_untouched_days_and_keeps_others(spark, tmp_path):
    store = PointStore(spark, str(tmp_path / "store"))
    schema = "cadence string, element string, gh_id string, ts timestamp, value double"
    store.upsert(spark.createDataFrame([
        ("10M", "T", "A1", _utc(2023, 12, 31, 23, 50), 0.5),
        ("10M", "T", "A1", _utc(2024, 1, 20), 2.0),
        ("DLY", "SRA", "A1", _utc(2024, 1, 20), 9.0),
        ("10M", "T", "A1", _utc(2024, 2, 1), 3.0),
    ], schema))
    new = spark.createDataFrame([("10M", "T", "A1", _utc(2024, 1, 15, 10), 7.0)], schema)
    before = _rows(store)
    editions = store.stage_months(new, [("202401", "10M")])
    assert _rows(store) == before  # a run that stops here leaves the old month
    store.commit(editions, reloaded=True)
    got = _rows(store)
    assert ("10M", "T", "A1", "2024-01-20T00:00:00", 2.0) not in got
    assert ("10M", "T", "A1", "2024-01-15T10:00:00", 7.0) in got
    assert ("DLY", "SRA", "A1", "2024-01-20T00:00:00", 9.0) in got
    assert ("10M", "T", "A1", "2023-12-31T23:50:00", 0.5) in got and len(got) == 4
    assert [tuple(r) for r in store.reloaded_months().collect()] == [("202401", "10M")]
    store.upsert(new.selectExpr("cadence", "element", "gh_id", "ts + INTERVAL 1 DAY AS ts", "value"))
    assert len(_rows(store)) == 5
    store.delete_month("202401")
    assert store.reloaded_months().isEmpty()  # later loads may fill the month again
    store.upsert(new)
    got = _rows(store)
    assert sorted(r[3][:10] for r in got) == ["2023-12-31", "2024-01-15", "2024-02-01"]
    # December works like any other month and removes nothing of January
    store.delete_month("202312")
    got = _rows(store)
    assert len(got) == 2 and all(not r[3].startswith("2023-12") for r in got)


def test_hourly_pipeline_rerun_changes_nothing(spark, small_dir, tmp_path):
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    n = pipelines.run_hourly_ingest(spark, small_dir, store, quarantine)
    before = _rows(PointStore(spark, store))
    pipelines.run_hourly_ingest(spark, small_dir, store, quarantine)
    assert _rows(PointStore(spark, store)) == before and len(before) == n
    want = sorted(("10M", r["element"], r["gh_id"], r["ts"].isoformat(), r["value"]) for r in ingest.hourly_ingest(spark, small_dir).collect())
    assert before == want


def test_only_unsent_batches_are_sent_again(spark, tmp_path):
    lines = spark.range(23).selectExpr("id DIV 5 AS batch", "concat('line ', id) AS line")
    out = tmp_path / "sent"
    out.mkdir()

    def send(batch, records):
        if batch in failing:
            raise OSError("made-up failure of the receiver")
        with open(out / f"{batch}.txt", "x") as fh:  # fails if a batch comes twice
            fh.write("\n".join(records))

    failing = {1, 3}
    assert send_batches(lines, send, str(tmp_path / "ledger"), together=2) == 2
    failing = set()
    other = lines.selectExpr("batch + 1 AS batch", "line")  # the batches stay as they were first written down
    assert [send_batches(other, send, str(tmp_path / "ledger")) for _ in range(2)] == [0, 0]
    sent = {int(p.stem): sorted(p.read_text().splitlines()) for p in out.iterdir()}
    assert sent == {b: sorted(f"line {i}" for i in range(23) if i // 5 == b) for b in range(5)}


def test_changes_are_sent_as_records(spark, tmp_path):
    changes = spark.createDataFrame(
        [("10M", "T", "G 1", _utc(2024, 1, 1), "update", 1.0, 2.5), ("10M", "T", "G2", _utc(2024, 1, 1), "delete", 1.0, None)],
        "cadence string, element string, gh_id string, ts timestamp, change string, old_value double, new_value double")
    path = str(tmp_path / "records")

    def send(batch, records):
        with open(path, "w") as fh:
            fh.write("\n".join(records))

    assert pipelines.run_correction_export(changes, send, str(tmp_path / "ledger")) == 0
    with open(path) as fh:
        assert fh.read().splitlines() == ["T G2 1704067200000000000", "T G\\ 1=2.5 1704067200000000000"]


def test_monthly_reload_pipeline_follows_the_gate(spark, small_dir, tmp_path):
    from meteoflow.plans import manifest

    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    gate = {r["month"]: r["ready"] for r in manifest.readiness_gate(spark, small_dir).collect()
            if "/10min/" in r["folder_url"]}
    for month, ready in sorted(gate.items()):
        before = _rows(PointStore(spark, store))
        done = pipelines.run_monthly_reload(spark, small_dir, store, quarantine, month)
        assert done == ready
        after = _rows(PointStore(spark, store))
        if not ready:
            assert after == before
        else:
            want = sorted(("10M", r["element"], r["gh_id"], r["ts"].isoformat(), r["value"])
                          for r in ingest.monthly_reload(spark, small_dir, month).collect())
            assert [r for r in after if r[3].replace("-", "")[:6] == month] == [
                r for r in want if r[3].replace("-", "")[:6] == month]
    assert any(gate.values())
