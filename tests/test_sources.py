"""Text and CSV sources on made-up dirty lines: parsing, validation and request outcomes."""

from __future__ import annotations

import pytest

from fleetlife import config
from fleetlife.sources import text

LINES = "file_name string, line_no long, line string"
UPLOAD_LINES = "file_name string, line_no long, line string, arrived_at timestamp"


def _cycle_line(unit, cycle, sep=" ", tail="  "):
    values = [str(unit), str(cycle)] + [f"{0.5 + i:.4f}" for i in range(24)]
    return sep.join(values) + tail


def test_cycle_text_parsing_and_quarantine(spark):
    # Made-up archive lines: trailing blanks, a doubled space, CR, a blank line,
    # a repeated line, a short line, NaN and ? cells.
    good = _cycle_line(1, 1)
    rows = [
        ("archive/b1/train_FD005.txt", 1, good),
        ("archive/b1/train_FD005.txt", 2, _cycle_line(1, 2, sep="  ") + "\r"),
        ("archive/b1/train_FD005.txt", 3, "   "),
        ("archive/b1/train_FD005.txt", 4, good),
        ("archive/b1/train_FD005.txt", 5, " ".join(good.split()[:25])),
        ("archive/b1/train_FD005.txt", 6, " ".join(good.split()[:2] + ["NaN", "?"] + good.split()[4:]).replace("1 1 ", "1 3 ", 1)),
        ("archive/b1/test_FD006.txt", 1, _cycle_line(7, 1)),
        ("archive/b1/test_FD006.txt", 2, "x 2 " + " ".join(good.split()[2:])),
    ]
    parsed, quarantine = text.parse_cycle_text(spark.createDataFrame(rows, LINES))
    got = {(r.dataset, r.split, r.unit_id, r.time_cycles): r for r in parsed.collect()}
    assert set(got) == {("FD005", "train", 1, 1), ("FD005", "train", 1, 2), ("FD005", "train", 1, 3), ("FD006", "test", 7, 1)}
    assert got[("FD005", "train", 1, 1)].line_no == 1
    assert got[("FD005", "train", 1, 2)].s_21 == pytest.approx(23.5)
    third = got[("FD005", "train", 1, 3)]
    assert third.setting_1 is None and third.setting_2 is None and third.setting_3 == pytest.approx(2.5)
    bad = sorted((r.file_name.rsplit("/", 1)[1], r.line_no) for r in quarantine.collect())
    assert bad == [("test_FD006.txt", 2), ("train_FD005.txt", 5)]


def test_truth_positions_keep_bad_lines(spark):
    # Made-up truth files with padding, CR, a mistyped value and a final empty line.
    rows = [
        ("truth/b1/RUL_FD001.txt", 1, " 112 "),
        ("truth/b1/RUL_FD001.txt", 2, "98\r"),
        ("truth/b1/RUL_FD001.txt", 3, "6O"),
        ("truth/b1/RUL_FD001.txt", 4, "140"),
        ("truth/b1/RUL_FD001.txt", 5, ""),
        ("truth/b2/RUL_FD001.txt", 1, "7"),
    ]
    truth, quarantine = text.parse_rul_truth(spark.createDataFrame(rows, LINES))
    got = sorted((r.dataset, r.sample_index, r.rul, r.line_no) for r in truth.collect())
    assert got == [("FD001", 0, 112, 1), ("FD001", 1, 98, 2), ("FD001", 2, None, 3), ("FD001", 3, 140, 4), ("FD001", 4, 7, 1)]
    assert [r.line_no for r in quarantine.collect()] == [3]


def _upload(name, header, body):
    lines = [header] + body
    return [(name, i + 1, line, None) for i, line in enumerate(lines)]


def _values(unit, cycle, bad=None):
    cells = [str(unit), str(cycle)] + [f"{1.0 + i}" for i in range(24)]
    if bad is not None:
        cells[bad] = "n/a"
    return cells


def _upload_table(spark):
    # Made-up operator uploads: long names in another order with an extra
    # column and CRLF ends, a file with a bad cell, one lacking a column, and
    # one with only a header.
    long_cols = [config.LONG_NAMES[c] for c in config.TELEMETRY_COLUMNS]
    order = list(reversed(range(26)))
    header_a = ",".join(["note"] + [long_cols[i].upper() for i in order]) + "\r"
    body_a = [",".join(["x"] + [_values(u, c)[i] for i in order]) + "\r" for u, c in [(2, 1), (2, 2), (1, 1)]] + ["\r"]
    short_cols = list(config.TELEMETRY_COLUMNS)
    rows = _upload("up/fleet_fd001_1.csv", header_a, body_a)
    rows += _upload("up/fleet_fd002_2.csv", ",".join(short_cols), [",".join(_values(1, 1)), ",".join(_values(1, 2, bad=5))])
    rows += _upload("up/fleet_fd003_3.csv", ",".join(short_cols[:-1]), [",".join(_values(1, 1)[:-1])])
    rows += _upload("up/fleet_fd004_4.csv", ",".join(short_cols), [])
    return spark.createDataFrame(rows, UPLOAD_LINES)


def _write(folder, name, lines, ending="\n"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(ending.join(lines) + ending)
    return path


def _sorted(df):
    return sorted(tuple(r) for r in df.drop("file_name").collect())


def test_large_text_files_are_read_in_blocks_with_exact_line_numbers(spark, tmp_path):
    # Made-up lines of very different lengths, blank ones and carriage returns among them.
    files = {"a.txt": ["x" * (i * 37 % 90) + ("\r" if i % 5 == 0 else "") for i in range(400)], "b.txt": ["", "last"], "c.txt": []}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + ("\n" if name == "a.txt" else ""), newline="")
    whole = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        found = text.read_text_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", whole)
    assert sorted((r.file_name[-5:], r.line_no, r.line) for r in found) == [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]


def test_filter_fleet_and_first_samples(spark):
    from fleetlife.operators.profiles import filter_fleet, first_samples

    # Made-up scored samples of two runs.
    rows = [("a", "FD001", i, "CRITICAL" if i % 3 == 0 else "NORMAL") for i in range(7)] + [("b", "FD002", i, "WARNING") for i in range(3)]
    df = spark.createDataFrame(rows, "run_id string, dataset string, sample_index long, status string")
    assert filter_fleet(df, dataset="FD001", status="CRITICAL").count() == 3
    assert filter_fleet(df).count() == 10
    got = sorted((r.run_id, r.position, r.sample_index) for r in first_samples(df, 2, offset=1).collect())
    assert got == [("a", 2, 1), ("a", 3, 2), ("b", 2, 1), ("b", 3, 2)]
