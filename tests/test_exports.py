"""Tests for reading CSV exports. The malformed lines in these tests are synthetic."""

import pytest

from heliofleet.operators import profiling
from heliofleet.sources.archive import unpack_files
from heliofleet.sources.exports import Exports
from heliofleet.tables import PLANT_FILES
from tests.helpers import make_df, get_plan_text, collect_sorted, session_options


def make_exports(spark, directory, files):
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return Exports.read(spark, str(directory))


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    files = {
        "Plant_1_Generation_Data.csv": (
            "\N{BYTE ORDER MARK}SOURCE_KEY,AC_POWER,PLANT_ID\r\na , 1e1 ,7\r\n\r\nNA,1d,7.0\r\nb"
        ),
        "Plant_2_Generation_Data.csv": (
            '\n"NOTE, free","PLANT_ID",SOURCE_KEY\n"x,y",8,"c""\\",surplus\n,9223372036854775808,""\n'
        ),
        "Plant_3_Generation_Data.csv.tmp": "SOURCE_KEY\nleft over",
        "Plant_4b_Generation_Data.csv": "SOURCE_KEY\nmisnamed",
    }
    exports = make_exports(spark, tmp_path, files)
    feed_df = exports.numbered_feed("generation")
    assert collect_sorted(exports.feed("generation")) == collect_sorted(
        feed_df.drop("line_no", "arrival_id")
    )
    feed_df = feed_df.selectExpr("int(substr(file_name, 7, 1)) AS file", "*")
    assert collect_sorted(
        feed_df, "file", "line_no", "source_key", "ac_power", "plant_id"
    ) == [
        (1, 2, "a ", 10, 7),
        (1, 4, None, None, None),
        (1, 5, "b", None, None),
        (2, 3, 'c"\\', None, 8),
        (2, 4, None, None, None),
    ]


def test_row_order_and_header_are_preserved_across_file_splits(
    spark, at_any_size, tmp_path
):
    def make_csv(first_id):
        return (
            "\n" * 1500
            + "PLANT_ID\n"
            + "".join(f"{number}\n" for number in range(first_id, first_id + 1000))
        )

    file_numbers = ["9", "010", "10", "1" + "0" * 30]
    files = {
        f"Plant_{number}_Weather_Sensor_Data.csv": make_csv(1000 * index)
        for index, number in enumerate(file_numbers)
    }
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        exports = make_exports(spark, tmp_path, files)
        assert exports.lines.select("file_name", "block_start").distinct().count() > 20

        rows = collect_sorted(
            exports.numbered_feed("weather"), "arrival_id", "plant_id", "line_no"
        )
        assert [row[1:] for row in rows] == [
            (number, 1502 + number % 1000) for number in range(4000)
        ]
        preview_df = profiling.preview_exports(exports).filter(
            "file_name LIKE 'Plant_010%'"
        )
        assert collect_sorted(preview_df, "row_no", "cell") == [
            (row, str(999 + row)) for row in range(1, 6)
        ]
    assert collect_sorted(exports.feed("weather"), "plant_id") == [
        (number,) for number in range(4000)
    ]


def test_wide_file_is_scanned_directly_without_affecting_other_files_or_plan_size(
    spark, tmp_path
):
    narrow_files = {
        "Plant_1_Weather_Sensor_Data.csv": '"PLANT_ID","IRRADIATION"\n'
        + '"1","0.5"\n' * 2000
    }
    before_df = make_exports(spark, tmp_path, narrow_files).feed("weather")
    extra_columns = ",".join(f'"EXTRA {number}"' for number in range(3000))
    wide_files = {
        "Plant_2_Weather_Sensor_Data.csv": f"{extra_columns},PLANT_ID\n{extra_columns},2\n"
    }
    after_df = make_exports(spark, tmp_path, wide_files).feed("weather")

    plan = get_plan_text(after_df)
    assert len(plan) < 1.1 * len(get_plan_text(before_df)) and "FileScan text" in plan
    assert collect_sorted(after_df, "plant_id", "irradiation") == [(1, 0.5)] * 2000 + [
        (2, None)
    ]


@pytest.mark.parametrize("header", ["PLANT_ID,NOTE", "PLANT_ID,AS OF 12:00"])
def test_repeated_headers_are_read_as_data_rows(spark, tmp_path, header):
    files = {
        "Plant_1_Weather_Sensor_Data.csv": f"{header}\n1,9:30\n{header}\n{header}\n2,\n"
    }
    assert collect_sorted(
        make_exports(spark, tmp_path, files).feed("weather"), "plant_id"
    ) == [(None,), (None,), (1,), (2,)]


def test_profile_distinguishes_missing_from_unparseable_values(spark, tmp_path):
    files = {
        "Plant_1_Generation_Data.csv": "SOURCE_KEY,WHOLE,GAPPY,FAULTY,CUT\na,1,1,1.5\nA,-2,NA,ERR\nnull,3,2,\n",
        "Plant_1_Weather_Sensor_Data.csv": '"ONLY,HEADER"\n',
        "Plant_2_Generation_Data.csv": "\r\n",
    }
    profile_df = profiling.profile_exports(make_exports(spark, tmp_path, files))
    assert collect_sorted(
        profile_df,
        "column_name",
        "data_type",
        "n_null",
        "n_rows",
        "n_cols",
        "n_inverters",
    ) == [
        ("CUT", "float", 3, 3, 5, 2),
        ("FAULTY", "text", 1, 3, 5, 2),
        ("GAPPY", "float", 1, 3, 5, 2),
        ("ONLY,HEADER", "text", 0, 0, 1, None),
        ("SOURCE_KEY", "text", 1, 3, 5, 2),
        ("WHOLE", "integer", 0, 3, 5, 2),
    ]


def test_unpack_files_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    files = {
        "one.csv": "\N{BYTE ORDER MARK}逆\r\nno line end",
        "empty.csv": "",
        "packed.csv.gz": "not really",
    }
    output_dir = tmp_path / "with blank"
    assert (
        unpack_files(
            make_df(spark, PLANT_FILES, [*files.items(), ("../outside.csv", "x")]),
            str(output_dir),
        )
        == 3
    )
    assert {
        path.name: path.read_bytes().decode()
        for path in tmp_path.rglob("*")
        if path.is_file()
    } == files
