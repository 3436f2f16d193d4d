import math
from collections import Counter
from datetime import UTC, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from odograph.jobs import imports
from odograph.plans import track_files as plans
from odograph.schemas import REPORT_LOG_LINES
from odograph.sources import coordinate_lists, nmea, report_logs
from odograph.sources.files import read_track_files, unpack_track_files
from odograph.streaming.running import RunConfig
from tests.brute_force import read_table_rows
from tests.builders import make_dataframe, make_nmea_sentence, make_track_files
from tests.comparison import assert_rows_equal

LOG_LINE = '{"userId":1,"tripId":2,"seq":3,"received_at":"2024-03-04T08:00:00Z","class":"TPV","altitude":9}'


def test_track_files_round_trip_byte_for_byte(spark, tmp_path):
    files_df = make_track_files(spark, "\ufeffa\r\nü\r", "\n")
    unpack_track_files(files_df, f"{tmp_path}/my files", "csv")
    assert_rows_equal(
        read_track_files(spark, f"{tmp_path}/my files", "csv"),
        [(1, 1, "\ufeffa\r\nü\r"), (1, 2, "\n")],
    )
    with pytest.raises(FileExistsError):
        unpack_track_files(files_df, f"{tmp_path}/my files", "csv")


@pytest.mark.parametrize(
    ("extension", "load", "text"),
    [
        ("csv", imports.import_coordinate_lists, "1,2"),
        ("gpx", imports.import_gpx_files, '<gpx><wpt lat="1" lon="2"/></gpx>'),
        (
            "nmea",
            imports.import_nmea_logs,
            make_nmea_sentence("GPRMC,000001.000,A,0100.000,N,00200.000,E,,0,010124"),
        ),
    ],
    ids=["csv", "gpx", "nmea"],
)
def test_import_loads_valid_files_and_records_empty_and_misnamed_files(
    spark, tmp_path, extension, load, text
):
    (input_dir := tmp_path / "my files").mkdir()
    for name, content in {"7_1": text, "7_2": "", "día 1+%": text}.items():
        (input_dir / f"{name}.{extension}").write_text(content)
    assert_rows_equal(
        load(spark, str(input_dir), f"{tmp_path}/out").select("file_id", "lat", "lon"),
        [(1, 1, 2)],
    )
    skipped = [("7_2", 7, 2, "empty"), ("día 1+%", None, None, "misnamed")]
    expected = [
        (f"file:{input_dir}/{name}.{extension}", *fields) for name, *fields in skipped
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/unreadable_files"), expected)


def test_nmea_import_joins_altitude_from_adjacent_gga_and_records_corrupt_lines(
    spark, tmp_path
):
    # Synthetic log with intentionally corrupt lines.
    lines = [
        make_nmea_sentence("GPGGA,235959.900,4807.500,N,01130.000,W,1,08,0.9,545.4,M"),
        make_nmea_sentence("GPRMC,235959.900,A,4807.500,N,01130.000,W,3.6,0,311223"),
        make_nmea_sentence("GPRMC,000000.000,A,4807.50,N,01130.0,W,1,0,010124"),
        "",
        make_nmea_sentence("GNRMC,000001.000,A,0030.000,S,17945.000,E,,0,010124"),
        make_nmea_sentence("GNGGA,000001.000,0030.000,S,17945.000,E,1,08,0.9,-3,M"),
        make_nmea_sentence("GPRMC,000002.000,V,0130.000,S,17945.000,E,1,0,010124"),
        make_nmea_sentence(
            "GPRMC,000003.000,A,0230.000,S,17945.000,E,1,0,010124"
        ).replace("0230", "0231"),
        "$GPRMC,0000",
    ]
    (tmp_path / "7_1.nmea").write_bytes("\r\n".join(lines).encode())
    output_dir = f"{tmp_path}/_import"
    expected = [
        (
            1,
            2,
            7,
            48.125,
            -11.5,
            545.4,
            1.852,
            datetime(2023, 12, 31, 23, 59, 59, tzinfo=UTC),
        ),
        (1, 5, 7, -0.5, 179.75, -3.0, 0.0, datetime(2024, 1, 1, 0, 0, 1, tzinfo=UTC)),
    ]
    assert_rows_equal(
        imports.import_nmea_logs(spark, str(tmp_path), output_dir), expected
    )
    corrupt_df = spark.read.parquet(f"{output_dir}/damaged_lines").select(
        "line_no", "line", "verdict"
    )
    assert_rows_equal(
        corrupt_df, [(8, lines[7], "bad_checksum"), (9, lines[8], "malformed")]
    )


def test_checksum_validation_handles_any_length_hex_case_and_special_characters(spark):
    bodies = ["GPTXT,µ*$,0123456789abcdef"[:length] for length in range(27)]
    valid_lines = [
        make_nmea_sentence(body)[:-2] + make_nmea_sentence(body)[-2:].lower()
        for body in bodies
    ]
    audit_df = nmea.audit_sentences(
        make_track_files(
            spark,
            "\n".join(valid_lines),
            "\n".join(f"$x{line[1:]}" for line in valid_lines),
            "",
        )
    )
    assert_rows_equal(
        audit_df.select("file_id", "other_sound", "bad_checksum"),
        [(1, 27, 0), (2, 0, 27), (3, 0, 0)],
    )


def test_coordinate_lists_skip_headers_on_any_line(spark):
    text = "\ufeff1.5,2\r\nlatitude,longitude\n\n -3 , 4 ,stop\n5\n95,1\n0,0"
    result_df = coordinate_lists.points(make_track_files(spark, text)).select(
        "line_no", "lat", "lon"
    )
    assert_rows_equal(result_df, [(1, 1.5, 2), (4, -3, 4), (7, 0, 0)])


def test_gpx_import_preserves_point_numbers_and_rejects_truncated_file(spark, tmp_path):
    document = """<?xml version="1.0" encoding="UTF-8"?><gpx xmlns="urn:gpx" xmlns:p="urn:planner">
        <wpt lat='1' lon='2'><name> Fish &amp; Chips </name><desc>lunch</desc></wpt>
        <rte><rtept lat="3" lon="4"><desc>left</desc>
             <extensions><p:distance>12.5</p:distance><p:time>9000</p:time></extensions></rtept></rte>
        <trk><trkseg/><trkseg><trkpt lat="" lon="1"/><trkpt lat="91" lon="1"/></trkseg></trk>
        <trk><trkseg><trkpt lat="0" lon="6"><ele>high</ele><time>2024-03-04T09:00:00+01:00</time></trkpt></trkseg></trk>
    </gpx>"""
    (tmp_path / "7_1.gpx").write_text(document)
    (tmp_path / "7_2.gpx").write_text(document[:-3])
    output_dir = f"{tmp_path}/_import"
    expected = [
        (1, "wpt", 1, None, 1.0, 2.0, None, None, "Fish & Chips", None),
        (1, "rtept", 1, None, 3.0, 4.0, None, None, "left", 12.5),
        (
            1,
            "trkpt",
            3,
            3,
            0.0,
            6.0,
            None,
            datetime(2024, 3, 4, 8, tzinfo=UTC),
            None,
            None,
        ),
    ]
    assert_rows_equal(
        imports.import_gpx_files(spark, str(tmp_path), output_dir).drop(
            "user_id", "name"
        ),
        expected,
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/unreadable_files").select("file_id"), [(2,)]
    )


def parse_points_with_dom(file_id, text):
    try:
        elements = minidom.parseString(text).getElementsByTagName("*")
    except ExpatError:
        return
    tag_counts = Counter()
    for element in elements:
        tag = element.localName
        tag_counts[tag] += 1
        lat, lon = (
            float(element.getAttribute(name) or math.nan) for name in ("lat", "lon")
        )
        if abs(lat) <= 90 and abs(lon) <= 180:
            descendants = [
                node
                for node in element.getElementsByTagName("*")
                if node.localName != "extensions"
            ]
            child_text = {
                node.localName: node.firstChild.data.strip()
                for node in descendants
                if node.parentNode is element
            }
            leg_distances = [
                float(node.firstChild.data)
                for node in descendants
                if node.localName == "distance"
            ]
            yield (
                *(
                    file_id,
                    tag,
                    tag_counts[tag],
                    tag_counts["trkseg"] if tag == "trkpt" else None,
                    lat,
                    lon,
                ),
                float(child_text["ele"]) if "ele" in child_text else None,
                (
                    datetime.fromisoformat(child_text["time"])
                    if "time" in child_text
                    else None
                ),
                child_text.get("name", child_text.get("desc")),
                leg_distances[0] if leg_distances else None,
            )


def test_sample_gpx_points_match_dom_parser(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    files = read_table_rows(data_dir, "gpx_files")
    expected = [
        point
        for file in files
        for point in parse_points_with_dom(file["file_id"], file["file_text"])
    ]
    assert_rows_equal(plans.gpx_points(spark, data_dir), expected)


def test_logs_are_named_by_relative_path_and_malformed_lines_are_quarantined_verbatim(
    spark, tmp_path
):
    log_path = tmp_path / "raw logs" / "unit 1" / "a+b%.jsonl"
    log_path.parent.mkdir(parents=True)
    log_path.write_text(f"{LOG_LINE}\n{LOG_LINE[:30]}\n\n")
    loaded_df = imports.import_report_logs(
        spark, f"{tmp_path}/raw logs", f"{tmp_path}/out"
    )
    expected = [("unit 1/a+b%.jsonl", True, "TPV", None)]
    assert_rows_equal(
        loaded_df.select("log_name", "is_online", "report_class", "alt"), expected
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine").select("log_line"),
        [(LOG_LINE[:30],), ("",)],
    )


def test_unpacked_logs_round_trip_arbitrary_names_and_lines(spark, tmp_path):
    # Synthetic corrupt lines for this test.
    log_name = "журнал/" * 43
    corrupt_lines = ["cut\nin two +%", "\ufeffmarked", "ends\r", LOG_LINE + ",null]}"]
    lines_df = make_dataframe(
        spark,
        [(log_name, line) for line in [LOG_LINE.replace(",", ",\n"), *corrupt_lines]],
        REPORT_LOG_LINES,
    )
    report_logs.unpack_logs(lines_df, f"{tmp_path}/logs")
    assert_rows_equal(
        imports.import_report_logs(spark, f"{tmp_path}/logs", f"{tmp_path}/out").select(
            "log_name"
        ),
        [(log_name,)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [(log_name, line) for line in corrupt_lines],
    )


def test_logs_can_be_read_as_a_stream(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    lines_df = report_logs.read_log_lines(spark, f"{tmp_path}/logs", stream=True)
    parsed_df = report_logs.filter_valid_reports(report_logs.parse_log_lines(lines_df))
    for log_name in ("first", "second"):
        (tmp_path / "logs" / log_name).write_text(f"{LOG_LINE}\nnoise")
        RunConfig(f"{tmp_path}/progress").into_files(parsed_df, f"{tmp_path}/out")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("log_name", "seq"),
        [("first", 3), ("second", 3)],
    )
