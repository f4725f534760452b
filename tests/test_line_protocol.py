import math
import random
import struct

import pytest

from rackwatt.sinks.line_protocol import lines_table, write_line_protocol
from rackwatt.sinks.quarantine import quarantine_table
from rackwatt.sources.line_files import read_line_files
from tests.rows import make_df, settings, values

POINTS_SCHEMA = "seq BIGINT, rack_id STRING, measurement STRING, tags MAP<STRING,STRING>, fields MAP<STRING,DOUBLE>, ts_ns BIGINT"


def test_sorts_tags_and_fields_and_quarantines_unwritable_points(spark, output):
    points = [
        (
            0,
            "r1",
            "m",
            {"z": "1", "gone": "", "\n": None},
            {"b": 2.0, "a": 1.0, "c": math.nan, "": None},
            5,
        ),
        (1, None, "m", {}, {"only": math.inf}, 5),
        (2, None, "", {}, {"v": 1.0}, 5),
        (3, None, "m", {"": "x"}, {"v": 1.0}, 5),
        (4, None, "m", {}, {"": 1.0}, 5),
        (5, None, "#m", {}, {"v": 1.0}, 5),
        (6, "r\n1", "m", {}, {"v": 1.0}, 5),
    ]
    written_df = write_line_protocol(
        make_df(spark, POINTS_SCHEMA, points), output, ["rack_id"]
    )
    assert values(written_df) == [
        (0, "m,rack_id=r1,z=1", "m,rack_id=r1,z=1 a=1.0,b=2.0 5", 2, 5)
    ]
    assert values(lines_table(spark, output).read(), "line") == [
        "m,rack_id=r1,z=1 a=1.0,b=2.0 5"
    ]
    expected_reasons = {
        2: "empty_name",
        3: "empty_name",
        4: "empty_name",
        5: "comment",
        6: "control_character",
    }
    assert (
        dict(values(quarantine_table(spark, output).read(), "payload_id", "reason"))
        == expected_reasons
    )


def test_lines_are_numbered_by_file_and_position_regardless_of_input_splits(
    spark, tmp_path
):
    for filename, line_numbers in {
        "b.txt": range(300, 2000),
        "a.txt": range(300),
        "c.txt": range(2000, 2010),
    }.items():
        (tmp_path / filename).write_text(
            "".join(f"{number}\n" for number in line_numbers)
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert values(read_line_files(spark, str(tmp_path)), "seq", "int(line)") == [
            (n, n) for n in range(2010)
        ]
