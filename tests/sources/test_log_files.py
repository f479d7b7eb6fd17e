"""Tests for tailing log files. All log lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from isotherm.sources.log_files import LogFiles, line_no


def test_lines_are_ingested_once_in_order_across_appends_restarts_and_truncation(
    spark, tmp_path
):
    def read_new_lines(version, interrupt=False):
        def collect_batch(lines_df):
            ordered_df = lines_df.orderBy("entry_id").withColumn(
                "line_no", line_no(F.col("entry_id"))
            )
            batches[version] = ordered_df.collect()
            if interrupt:
                raise InterruptedError

        log_files = LogFiles(
            spark, str(log_dir), str(tmp_path / "progress"), slice_bytes=8
        )
        log_files.read_on(collect_batch, version)
        return [
            (row.source_file, row.line_no, row.raw_line)
            for row in batches.get(version, [])
        ]

    batches, log_dir = {}, tmp_path / "logs"
    log_dir.mkdir()
    (log_dir / "b.log").write_bytes(b"z first\nm second, over many slices\r\n\na th")
    initial_lines = [
        ("b.log", 1, "z first"),
        ("b.log", 2, "m second, over many slices"),
        ("b.log", 3, ""),
    ]
    with pytest.raises(InterruptedError):
        read_new_lines(0, interrupt=True)
    interrupted_batch = batches[0]
    (log_dir / "a.log").write_bytes(b"same\nsame\n")
    assert read_new_lines(0) == [
        *initial_lines,
        ("a.log", 1, "same"),
        ("a.log", 2, "same"),
    ]
    assert batches[0][:3] == interrupted_batch

    with open(log_dir / "b.log", "ab") as file:
        file.write("ïrd\n".encode())
    (log_dir / "a.log").write_bytes(b"anew\n")
    assert read_new_lines(1) == [("b.log", 4, "a thïrd"), ("a.log", 1, "anew")]
    assert read_new_lines(2) == []
