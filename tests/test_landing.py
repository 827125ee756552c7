"""Tests for reading CSV files from the landing zone. Malformed files are synthetic."""

import csv
import datetime as dt
import gzip
import io
import os
import random
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.text import MISSING_MARKERS
from forecourt.runtime.session import override_conf
from forecourt.schemas import FIELDS
from forecourt.sources import landing
from tests.support import (
    HEADER,
    at,
    get_executed_plan,
    sorted_rows,
    write_landing_file,
    rows,
    table,
    collect_task_metrics,
)

LANDING_COLUMNS = ("load_id", *FIELDS, "too_many_fields")
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": 150,
    "spark.sql.files.openCostInBytes": 0,
}


@pytest.fixture(params=["whole files", "small blocks", "compressed"])
def read(request, spark):
    """Yield a folder reader for each mode: whole files, files split into many blocks, and gzip."""

    def read_folder(folder):
        for path in list(folder.glob("*.csv")) if request.param == "compressed" else []:
            path.write_bytes(gzip.compress(path.read_bytes()))
            path.rename(f"{path}.gz")
        return landing.read_csv(spark, str(folder))

    with override_conf(
        spark, SMALL_PARTITIONS_CONF if request.param == "small blocks" else {}
    ):
        yield read_folder


def read_with_standard_library(load_id, content):
    header, *records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    for record in records:
        by_name = dict(reversed(list(zip(header, record + [""] * len(header)))))
        cells = [by_name.get(label, "") for label in FIELDS.values()]
        values = [None if cell in MISSING_MARKERS else cell for cell in cells]
        yield (load_id, *values, len(record) > len(header))


def test_columns_are_mapped_by_each_files_header(read, tmp_path):
    contents = [
        "\ufeff\r\n \t\nPct,Note,Make,Quantity,Month,Year\r\n1.5,x, A ,3,2,2020\r\n\r\n\u00a0\n",
        '"Year","Make","Make",month\n"NA","first",second,7',
        HEADER + HEADER + "1,2\n1,2,3,4,5,\n,,,,\n" + '""\n',
        HEADER + '1,2,"a,""b""\r\n\nc\\",4,"5"\n1,2,15" rims,4,5\n',
        HEADER,
        "",
    ]
    for load_id, content in enumerate(contents):
        write_landing_file(tmp_path, load_id, content)
    raw_rows = read(tmp_path).select(*LANDING_COLUMNS, "absent_fields").collect()
    assert sorted_rows(row[:-1] for row in raw_rows) == [
        (0, "2020", "2", " A ", "3", "1.5", False),
        (1, None, None, "first", None, None, False),
        (2, None, None, None, None, None, False),
        (2, None, None, None, None, None, False),
        (2, "1", "2", None, None, None, False),
        (2, "1", "2", "3", "4", "5", True),
        (2, "Year", "Month", "Make", "Quantity", "Pct", False),
        (3, "1", "2", '15" rims', "4", "5", False),
        (3, "1", "2", 'a,"b"\r\n\nc\\', "4", "5", False),
    ]
    absent_fields_by_load = {
        row.load_id: row.absent_fields for row in raw_rows if row.absent_fields
    }
    assert absent_fields_by_load == {1: ["month", "quantity", "pct"]}


def test_parsing_matches_stdlib_csv_on_random_files(read, tmp_path):
    rng = random.Random(1)
    plain_values = ["", "7", "NA", " b ", 'x"y', '"a"b""c', "\\", "\u6c7d"]
    fragments = ['""', ",", "\n", "\r\n", "a", ',""', "line\n" * 70]

    def random_field(allow_newlines):
        inner = "".join(
            rng.choices(
                fragments if allow_newlines else fragments[:2], k=rng.randrange(4)
            )
        )
        return f'"{inner}"' if rng.random() < 0.3 else rng.choice(plain_values)

    expected = []
    for load_id in range(6):
        header = ",".join(rng.sample([*FIELDS.values(), "Note"], 6))
        records = [
            ",".join(
                random_field(load_id > 1) for _ in range(rng.choice([2, 6, 6, 6, 7]))
            )
            for _ in range(15)
        ]
        content = rng.choice(["\n", "\r\n"]).join(
            [header, *records, ""][: 16 + load_id % 2]
        )
        write_landing_file(tmp_path, load_id, content)
        expected += read_with_standard_library(load_id, content)
    assert rows(read(tmp_path), *LANDING_COLUMNS) == sorted_rows(expected)


def test_unclosed_quote_corrupts_only_its_own_field(read, tmp_path):
    write_landing_file(tmp_path, 1, HEADER + '1,2,"open,4,5\n' + "1,2,later,4,5\n" * 40)
    write_landing_file(tmp_path, 2, HEADER + '1,2,"other",4,5\n')
    expected = [(1, '"open'), *[(1, "later")] * 40, (2, "other")]
    assert rows(read(tmp_path), "load_id", "make") == expected


def test_arbitrary_file_names_get_distinct_load_ids(read, tmp_path):
    noon_in_new_york = dt.datetime(2024, 1, 5, 17, tzinfo=dt.UTC).timestamp()
    for name in ["a b/sales[1]%20+.csv", "c/sales.csv", "c/sales.csv.gz"]:
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        content = (HEADER + "1,2,A,4,5\n").encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        os.utime(path, (noon_in_new_york, noon_in_new_york))
    loads = rows(read(tmp_path), "load_id", "make", "ingested_at")
    assert len({load[0] for load in loads}) == 3
    assert [load[1:] for load in loads] == [("A", dt.datetime(2024, 1, 5, 12))] * 3


def test_long_fields_and_wide_records_are_not_truncated(spark, tmp_path):
    long_value = 'a,"b"\n' * 100_000
    escaped_value = long_value.replace('"', '""')
    write_landing_file(
        tmp_path, 1, f'{HEADER}1,2,"{escaped_value}",4,5\n' + '"x",' * 50_000
    )
    raw_df = landing.read_csv(spark, str(tmp_path))
    assert rows(raw_df, "make", "too_many_fields") == [(long_value, False), ("x", True)]


def test_malformed_quotes_parse_identically_in_all_read_modes(read, tmp_path):
    write_landing_file(
        tmp_path, 1, HEADER + "1,2,before,4,5\n" * 20 + '2020,1,"Two\nLines",4,"5'
    )
    assert rows(read(tmp_path), "make", "pct") == [
        ("Two\nLines", '"5'),
        *[("before", "5")] * 20,
    ]


def test_headerless_file_consumes_only_first_row_as_header(read, tmp_path):
    write_landing_file(tmp_path, 1, "2020,1,A,4,5\n" * 30)
    record = ["2020", "1", "A", "4", "5"]
    assert (
        rows(read(tmp_path), "header", "fields", "make")
        == [(record, record, None)] * 29
    )


def test_large_file_is_read_in_parallel_without_shuffle(spark, tmp_path):
    file = write_landing_file(tmp_path, 1, HEADER + '1,2,"A, Inc.",4,5\n' * 200)
    with override_conf(spark, SMALL_PARTITIONS_CONF):
        raw_df = landing.read_csv(spark, str(tmp_path))
        assert not re.search("Exchange hash|Sort|Python", get_executed_plan(raw_df))
        assert raw_df.select(F.spark_partition_id()).distinct().count() > 20
    assert raw_df.count() == 200 and file.as_uri() in raw_df.inputFiles()


def test_unpack_archive_restores_landed_files(spark, tmp_path):
    content = "\ufeff" + HEADER + "1,2,\u6c7d,4,5\r\n"
    archive = [
        (-1, "a.csv", "hourly", at(0.0001), content),
        (2, "a.csv", "hourly", at(1), ""),
    ]
    folder = tmp_path / "with space"
    assert (
        landing.unpack_archive(table(spark, schemas.LANDED_FILES, archive), str(folder))
        == 2
    )
    assert sorted(path.read_bytes().decode() for path in folder.iterdir()) == [
        "",
        content,
    ]
    raw_df = landing.read_csv(spark, str(folder))
    assert rows(raw_df, "load_id", "ingested_at") == [(-1, at(0.0001))]


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        landing.read_csv(spark, str(tmp_path / "nowhere"))


def test_small_files_are_read_once(spark, tmp_path):
    content = HEADER + "2020,1,Alpha,4,5\n" * 50
    for load_id in range(100):
        write_landing_file(tmp_path, load_id, content)
    with collect_task_metrics(spark) as metrics:
        assert landing.read_csv(spark, str(tmp_path)).count() == 5000
    assert metrics["read"] == 100 * len(content)


def test_small_files_are_packed_into_fewer_tasks(spark, tmp_path):
    num_files = 20 * spark.sparkContext.defaultParallelism
    for load_id in range(num_files):
        write_landing_file(tmp_path, load_id, HEADER + "2020,1,Alpha,4,5\n")
    with override_conf(
        spark, {"spark.sql.files.maxPartitionBytes": "4m"}
    ), collect_task_metrics(spark) as metrics:
        assert landing.read_csv(spark, str(tmp_path)).count() == num_files
    assert metrics["tasks"] < num_files / 2


def test_large_file_among_small_files_skips_whole_file_read(spark, tmp_path):
    write_landing_file(tmp_path, 1, HEADER + "1,2,small,4,5\n")
    write_landing_file(tmp_path, 2, HEADER + "1,2,large,4,5\n" * 200)
    conf = {
        "spark.sql.files.openCostInBytes": "1k",
        "spark.sql.sources.binaryFile.maxLength": 99,
    }
    with override_conf(spark, conf):
        raw_rows = rows(landing.read_csv(spark, str(tmp_path)), "load_id", "make")
    assert raw_rows == [(1, "small"), *[(2, "large")] * 200]


def test_listing_uses_few_partitions_and_only_selected_files_are_read_once(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    content = HEADER + "2020,1,Alpha,4,5\n"
    for load_id in range(100 * cores):
        write_landing_file(tmp_path, load_id, content)
    files_df = landing.list_files(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() <= 2 * cores
    with collect_task_metrics(spark) as metrics:
        raw_df = landing.read_listed_files(files_df.filter("load_id < 40"))
        assert rows(raw_df, "load_id") == [(load_id,) for load_id in range(40)]
    assert metrics["read"] == 40 * len(content)
    assert rows(landing.read_listed_files(files_df.limit(0))) == []
