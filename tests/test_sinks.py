"""Sinks on hand-built rows (codes are made up for the test)."""

from datetime import datetime
from decimal import Decimal

from meterwise.operators.sinks import ProfileTable, SnapshotTable, export_csv, read_exported_csv, to_profile
from meterwise.schemas import PROFILE
from meterwise.settings import MEASURES


def profile_rows(spark, rows):
    """rows: (meter_id, device_no, contract_account, ts, kwh_imp)."""
    full = []
    for meter, device, account, ts, kwh in rows:
        values = {m: None for m in MEASURES}
        values["kwh_imp"] = kwh
        full.append((meter, device, *[values[m] for m in MEASURES], ts, account, None, None))
    return to_profile(spark.createDataFrame(full, PROFILE))


def test_csv_export_round_trip_keeps_spaces_and_plain_numbers(spark, tmp_path):
    rows = profile_rows(
        spark,
        [
            (1, " 0012", "0C1 ", datetime(2024, 1, 1, 0, 0), Decimal("1500.0000")),
            (2, None, "", datetime(2024, 1, 1, 0, 15), Decimal("-0.2500")),
            (3, "0,3", 'q"x', datetime(2024, 1, 1, 0, 30), None),
        ],
    )
    out = str(tmp_path / "202401010030")
    export_csv(rows, out)
    got = {r["meter_id"]: r for r in read_exported_csv(spark, out).collect()}
    assert got["1"]["device_no"] == " 0012" and got["1"]["contract_account"] == "0C1 "
    assert got["1"]["kwh_imp"] == "1500" and got["1"]["ts"] == "2024-01-01 00:00"
    assert got["1"]["period_year"] == "2023" and got["1"]["period_month"] == "12"
    assert got["2"]["kwh_imp"] == "-0.25" and got["2"]["device_no"] is None and got["2"]["contract_account"] is None
    assert got["3"]["device_no"] == "0,3" and got["3"]["contract_account"] == 'q"x' and got["3"]["kwh_imp"] is None


def test_append_twice_adds_nothing_and_keeps_existing_rows(spark, tmp_path):
    table = ProfileTable(spark, str(tmp_path / "profile"))
    first = profile_rows(spark, [(1, "D", "A", datetime(2024, 1, 1, 0, 15), Decimal("1"))])
    second = profile_rows(
        spark,
        [(1, "D", "A", datetime(2024, 1, 1, 0, 15), Decimal("9")), (1, "D", "A", datetime(2024, 1, 1, 0, 30), Decimal("2"))],
    )
    lo, hi = datetime(2024, 1, 1, 0, 15), datetime(2024, 1, 1, 0, 30)
    table.append(first, lo, lo)
    table.append(second, lo, hi)
    table.append(second, lo, hi)
    got = sorted((r["ts"], r["kwh_imp"]) for r in table.read().collect())
    assert got == [(datetime(2024, 1, 1, 0, 15), Decimal("1")), (datetime(2024, 1, 1, 0, 30), Decimal("2"))]


def test_snapshots_read_the_newest_committed_version(spark, tmp_path):
    snaps = SnapshotTable(spark, str(tmp_path / "cps"))
    assert snaps.read() is None
    snaps.write(spark.createDataFrame([(1, datetime(2024, 1, 1))], "meter_id BIGINT, last_ts TIMESTAMP_NTZ"))
    v2 = snaps.write(spark.createDataFrame([(1, datetime(2024, 1, 2))], "meter_id BIGINT, last_ts TIMESTAMP_NTZ"))
    (tmp_path / "cps" / "version=3").mkdir()
    assert v2 == 2 and snaps.latest_version() == 2
    assert snaps.read().first()["last_ts"] == datetime(2024, 1, 2)


def test_an_append_stopped_while_committing_is_not_written_again(spark, tmp_path):
    table = ProfileTable(spark, str(tmp_path / "profile"))
    at = [datetime(2024, 1, 1, 0, 15), datetime(2024, 1, 1, 0, 30)]
    rows = [(m, "D", "A", ts, Decimal("1")) for m in (1, 2) for ts in at]
    table.append(profile_rows(spark, rows[:2]), at[0], at[1])
    # Without the marker the folder looks as if the job had stopped after moving meter 1's files.
    (tmp_path / "profile" / "version=0" / "_SUCCESS").rename(tmp_path / "unfinished")
    table.append(profile_rows(spark, rows), at[0], at[1])
    assert sorted((r["meter_id"], r["ts"]) for r in table.read().collect()) == [r[::3][:2] for r in rows]


def test_rebuild_replaces_a_filled_table_and_appends_continue_in_it(spark, tmp_path):
    table = ProfileTable(spark, str(tmp_path / "profile"))
    old, new, more = (datetime(2024, 1, d, 0, 15) for d in (1, 2, 3))
    table.append(profile_rows(spark, [(1, "D", "A", old, Decimal("1"))]), old, old)
    table.rebuild(profile_rows(spark, [(1, "D", "A", new, Decimal("2"))]))
    assert [r["ts"] for r in table.read().collect()] == [new]
    table.append(profile_rows(spark, [(1, "D", "A", more, Decimal("3"))]), more, more)
    assert sorted(r["ts"] for r in table.read().collect()) == [new, more]
