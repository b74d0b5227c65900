"""CSV files read in blocks give the records that a reader of whole files finds."""

import csv
import io
import random

import pytest

from tidewater.sources.files import csv_record_text, read_csv_records


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_quoted_file_is_read_by_many_tasks(spark, tmp_path, end):
    rng = random.Random(5)
    # made-up fields full of what CSV has to quote
    cell = lambda: "".join(rng.choice(['a', 'é', ',', '"', '\n', ' ', '""', '\n\n', 'b,"']) for _ in range(rng.randrange(6)))
    rows = [["1", cell(), cell()] for _ in range(800)]
    text = io.StringIO()
    csv.writer(text, lineterminator=end).writerows([["id", "x", "y"], *rows])
    (tmp_path / "one.csv").write_text(text.getvalue(), encoding="utf-8", newline="")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 7
        got = read_csv_records(spark, str(tmp_path), ["y", "x"]).collect()
        numbers = [r.record for r in csv_record_text(spark, str(tmp_path)).select("record").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted((r.x, r.y) for r in got) == sorted((x, y) for _, x, y in rows)
    assert sorted(numbers) == list(range(1, 802))
