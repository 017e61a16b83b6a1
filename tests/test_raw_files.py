"""Tests for ingesting housing files and indicator downloads. All data is synthetic, some intentionally corrupt."""

import csv
import re
from collections import Counter
from contextlib import suppress
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from loantide import Settings
from loantide.cli import main
from loantide.plans import intake, market, replay
from loantide.plans.live import build_live_report
from loantide.sources import indicator_csv, raw_files
from loantide.sources.filesystem import Location
from loantide.sources.housing import read_positional_series
from loantide.sources.raw_files import BLOCK_BYTES, RawFiles, unpack_files
from tests.helpers import make_df, month, collect_tuples, write_inputs

HEADER = b"time,stat_name,item_code1,item_name1,item_name2,item_name3,data_value"


def read_download(spark, directory, *lines, end=b"\n", block_bytes=BLOCK_BYTES):
    (directory / "download.csv").write_bytes(end.join([HEADER, *lines]))
    return indicator_csv.split_and_validate_lines(
        RawFiles(Location(spark, directory)).line_blocks(block_bytes=block_bytes)
    )


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


def reference_parse_csv(book):
    """Return accepted record counts and per-file rejected line counts using Python's codec and CSV reader."""
    accepted, rejected = Counter(), Counter()
    for file in pq.read_table(book.folder / "indicator_files.parquet").to_pylist():
        for line in filter(None, re.split(rb"\r?\n", file["content"])[1:]):
            fields = []
            with suppress(UnicodeDecodeError, csv.Error):
                fields = next(csv.reader([line.decode("cp949")], strict=True))
            if len(fields) == 7:
                accepted[file["file_name"], *(field or None for field in fields)] += 1
            else:
                rejected[file["file_name"]] += 1
    return accepted, rejected


def test_unpacked_bytes_are_unchanged(spark, tmp_path):
    contents = {"a.csv": bytes(range(256)), "b.gz": b"not compressed", "empty": b""}
    unpack_files(
        make_df(spark, "name string, content binary", contents.items()),
        "name",
        Location(spark, tmp_path),
    )
    assert sorted(path.read_bytes() for path in tmp_path.iterdir()) == sorted(
        contents.values()
    )


def test_arbitrary_file_names_round_trip_through_filesystem(spark, tmp_path):
    names = [
        "",
        ".",
        "..",
        "../up",
        "_SUCCESS",
        "a b+c",
        "100%",
        "%41",
        "%",
        "a=b",
        "c:\\x",
        "*[?]{}",
        "서울",
        "x.txt",
    ]
    names += ["똠" * 100, "x.gz", "x" * 10_000]
    files_df = make_df(
        spark, "name string, content string", [(name, "1") for name in names]
    )
    unpack_files(files_df, "name", Location(spark, tmp_path / "my files"))
    unpacked_files = RawFiles(
        Location(spark, tmp_path / "my files"), files_df.select("name")
    )
    series_df = read_positional_series(unpacked_files, "value", month(198601))
    assert collect_tuples(series_df, "series_name") == sorted((name,) for name in names)
    assert [path.name for path in tmp_path.iterdir()] == ["my files"]


def test_plain_directories_can_replace_raw_file_tables(spark, tmp_path):
    contents = {
        "housing_files/national.txt": b"\n" * 228 + b"7",
        "indicator_files/a.csv": HEADER + b"\n201801,,X,,,,2",
    }
    write_files(tmp_path, contents)
    assert collect_tuples(market.housing_index_load(spark, str(tmp_path))) == [
        ("national", month(200501), 7)
    ]
    assert collect_tuples(
        intake.indicator_csv_ingest(spark, str(tmp_path)), "file_name", "data_value"
    ) == [("a.csv", "2")]
    assert collect_tuples(replay.stream_indicator_files(spark, str(tmp_path))) == [
        ("X", month(201801), 2, 1)
    ]


@pytest.mark.parametrize(
    "name, as_folder",
    [("똠" * 100, False), ("a b+%41.csv.gz", False), ("a b+%41.csv.gz", True)],
)
def test_batch_and_stream_lose_no_lines_with_special_file_names(
    spark, tmp_path, name, as_folder
):
    content = HEADER + b"\r\n \r\n\r\n201801,,X,,,,2\n\t\n\xff,,,,,,"
    rows = [] if as_folder else [{"file_name": name, "content": content}]
    input_dir = write_inputs(tmp_path / "in", indicator_files=rows)
    if as_folder:
        (tmp_path / "in" / "indicator_files").mkdir()
        (tmp_path / "in" / "indicator_files" / name).write_bytes(content)
    settings = Settings(output_dir=str(tmp_path / "out"))
    columns = ("file_name", "line_no", "raw_line", "problem")
    rejected = [
        (name, 2, b" ", "malformed"),
        (name, 5, b"\t", "malformed"),
        (name, 6, b"\xff,,,,,,", "undecodable"),
    ]

    assert collect_tuples(
        intake.indicator_csv_ingest(spark, input_dir, settings),
        "file_name",
        "data_value",
    ) == [(name, "2")]
    assert (
        collect_tuples(
            intake.indicator_rejected_lines(spark, input_dir, settings), *columns
        )
        == rejected
    )
    assert collect_tuples(
        replay.stream_indicator_files(spark, input_dir, settings)
    ) == [("X", month(201801), 2, 1)]
    assert (
        collect_tuples(
            spark.read.parquet(
                str(next(tmp_path.glob("out/streams/*/table.quarantine")))
            ),
            *columns,
        )
        == rejected
    )
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_reads_hidden_files_and_reconciles_all_files(spark, tmp_path):
    names = [".c", "_b", "_old/e", "a", "sub/a"]
    markers = ["_SUCCESS", "_temporary/0/a", "f._COPYING_", ".gone.crc"]
    indicator_content = HEADER + b"\n201801,,X,,,,2\nbroken"
    housing_content = b"\n" * 229 + b"7"
    write_files(
        tmp_path / "indicator_files",
        dict.fromkeys(names + markers, indicator_content) | {"empty": b""},
    )
    write_files(
        tmp_path / "housing_files",
        {f"{name}.txt": housing_content for name in names} | {"empty.txt": b""},
    )
    write_files(tmp_path / "housing_files", dict.fromkeys(markers, housing_content))
    job_args = spark, str(tmp_path), Settings(output_dir=str(tmp_path / "out"))

    assert collect_tuples(intake.indicator_csv_ingest(*job_args), "file_name") == [
        (name,) for name in names
    ]
    assert collect_tuples(market.housing_index_load(*job_args).dropna()) == [
        (name, month(200502), 7) for name in names
    ]
    assert collect_tuples(replay.stream_indicator_files(*job_args, deliveries=1)) == [
        ("X", month(201801), 2, 5)
    ]
    expected = [(name, "loaded", 1, 1) for name in names] + [
        (name, "marker", 0, 0) for name in markers
    ]
    actual = collect_tuples(
        market.raw_file_reconciliation(*job_args),
        "file_name",
        "status",
        "n_usable",
        "n_unusable",
    )
    assert actual == sorted([*expected, ("empty", "nothing usable", 0, 0)] * 2)


def test_overwritten_hidden_file_is_reloaded(spark, tmp_path):
    settings = Settings(output_dir=str(tmp_path / "out"))
    for value in (7, 8):
        write_files(tmp_path, {"housing_files/_b.txt": b"\n" * 228 + b"%d" % value})
        assert collect_tuples(
            market.housing_index_load(spark, str(tmp_path), settings), "housing_index"
        ) == [(value,)]


def test_stream_reports_hidden_files_and_ingests_them_after_rename(
    spark, tmp_path, caplog
):
    source_dir = tmp_path / "in box" / "indicator_files"
    settings = Settings(output_dir=str(tmp_path / "out"))
    write_files(
        source_dir,
        dict.fromkeys(
            ["a.csv", "_b.csv", ".old/c.csv", "_SUCCESS"], HEADER + b"\n201801,,X,,,,2"
        ),
    )

    def refresh_report():
        report = build_live_report(
            spark, "indicator_values", str(source_dir.parent), settings
        )
        report.catch_up()
        unread_df = spark.read.parquet(f"{tmp_path}/out/live/indicator_values.unread")
        return report.read().first().n_records, collect_tuples(unread_df, "path")

    assert (
        refresh_report() == (1, [(".old/c.csv",), ("_b.csv",)])
        and "until it is renamed" in caplog.text
    )
    (source_dir / "_b.csv").rename(source_dir / "b.csv")
    assert refresh_report() == (2, [(".old/c.csv",)])


@pytest.mark.parametrize("block_bytes", [1, 2, 7, 64])
def test_reads_each_line_once_with_correct_line_number_for_any_block_size(
    spark, tmp_path, block_bytes
):
    rng = Random(block_bytes)
    fragments = [b"\n", b"\r\n", b"\r", b"a", b"\x8c\x63", b"b" * 20]
    contents = {str(i): b"".join(rng.choices(fragments, k=i * 4)) for i in range(12)}
    write_files(tmp_path, contents)
    lines_df = indicator_csv.split_and_validate_lines(
        RawFiles(Location(spark, tmp_path)).line_blocks(block_bytes=block_bytes)
    )
    assert collect_tuples(lines_df, "file_name", "line_no", "raw_line") == sorted(
        (name, line_no, line)
        for name, content in contents.items()
        for line_no, line in enumerate(re.split(rb"\r?\n|\r\Z", content), start=1)
        if line and line_no > 1
    )


def test_large_file_is_split_into_bounded_blocks_across_partitions(spark, tmp_path):
    (tmp_path / "_all.csv").write_bytes(b"123456789\n" * 100_000)
    blocks_df = RawFiles(Location(spark, tmp_path / "_all.csv")).line_blocks(
        block_bytes=10_005
    )
    sizes, partition_ids = zip(
        *collect_tuples(
            blocks_df.selectExpr(
                "length(content) AS size", "spark_partition_id() AS task"
            )
        )
    )
    assert sum(sizes) == 10**6 and max(sizes) == 10_010 and len(set(partition_ids)) > 1


@pytest.mark.parametrize("block_bytes", [16, 10_000])
def test_oversized_lines_are_quarantined_without_affecting_adjacent_lines(
    spark, tmp_path, monkeypatch, block_bytes
):
    for module in (raw_files, indicator_csv):
        monkeypatch.setattr(module, "MAX_LINE_BYTES", 50)
    records = (b",,,,,," + b"x" * (size - 6) for size in (50, 51, 500, 7, 500))
    problems = collect_tuples(
        read_download(spark, tmp_path, *records, block_bytes=block_bytes),
        "line_no",
        "problem",
    )
    assert problems == list(
        enumerate([None, "too long", "too long", None, "too long"], start=2)
    )


def test_file_modified_after_listing_fails_job(spark, tmp_path):
    lines_df = read_download(spark, tmp_path, b"1,2,3,4,5,6,7")
    (tmp_path / "download.csv").write_bytes(HEADER)
    with pytest.raises(PythonException, match="download.csv has changed"):
        lines_df.collect()


def test_catalog_command_summarizes_single_download(spark, tmp_path):
    records = [
        "201801,,A,힣,,,1",
        "201801,,A,힣,,, 2 ",
        "201803,,A,똠,,,3",
        "2018Q1,,A,똠,,,4",
        "201712,,A,,,,-",
    ]
    records += [
        "201712,,A,,,,NaN",
        "201712,,A,,,,",
        "201801,,a,,,,x",
        "201805,,,y,,,5",
        "201805,,,z,,,5",
    ]
    records += ["201805,,,z,,,5", "", "too,few", '1,"2,3,4,5,6,7']
    write_files(
        tmp_path,
        {
            ".all.csv": b"\r\n".join(
                [HEADER, *(line.encode("cp949") for line in records)]
            )
        },
    )
    assert (
        main(
            [
                "catalog",
                f"{tmp_path}/.all.csv",
                f"--output={tmp_path}/out",
                f"--save={tmp_path}/result",
            ]
        )
        == 0
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/result")) == [
        (None, "z", 2, 3, 3, 1, month(201805), month(201805), 2),
        ("A", "똠", 2, 7, 3, 2, month(201801), month(201803), 2),
        ("a", None, 0, 1, 0, 0, None, None, 2),
    ]
    (lines_path,) = tmp_path.glob("out/runs/*/downloads/*/lines")
    outcome_counts = Counter(
        collect_tuples(spark.read.parquet(str(lines_path)), "outcome", "problem")
    )
    assert outcome_counts == {("accepted", None): 11, ("quarantined", "malformed"): 2}


def test_housing_trends_write_no_files(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path / "in",
        housing_files=[{"series_name": "똠" * 100, "content": "1\n" * 240}],
    )
    for job in (market.housing_trend_ratios, market.housing_trend_labels):
        assert (
            job(spark, input_dir, Settings(output_dir=str(tmp_path / "out"))).count()
            == 12
        )
    assert not (tmp_path / "out").exists()


def test_unparseable_lines_become_null_without_shifting_months(spark, tmp_path):
    (tmp_path / "crlf.txt").write_bytes(b"\r\n-\r\n 1.5 \r\n\r\n")
    (tmp_path / "lf.txt").write_bytes(b"1,204.5\n2\r3\n4")
    (tmp_path / "empty.txt").write_bytes(b"")
    files = RawFiles(Location(spark, tmp_path), suffix=".txt")
    assert collect_tuples(read_positional_series(files, "value", month(199911))) == [
        ("crlf", month(199911), None),
        ("crlf", month(199912), None),
        ("crlf", month(200001), 1.5),
        ("crlf", month(200002), None),
        ("lf", month(199911), None),
        ("lf", month(199912), None),
        ("lf", month(200001), 4.0),
    ]


def test_fields_are_parsed_as_unquoted_untrimmed_strings(spark, tmp_path):
    line = '2016Q3,"똠, ""뷁""", fmb ,기대인플레이션율,"",C:\\,"\\"'.encode("cp949")
    records_df = indicator_csv.accepted_records(
        read_download(spark, tmp_path, line, b"", line, end=b"\r\n")
    )
    assert (
        collect_tuples(records_df)
        == [
            (
                "download.csv",
                "2016Q3",
                '똠, "뷁"',
                " fmb ",
                "기대인플레이션율",
                None,
                "C:\\",
                "\\",
            )
        ]
        * 2
    )


def test_only_first_line_is_treated_as_header(spark, tmp_path):
    records_df = indicator_csv.accepted_records(
        read_download(spark, tmp_path, HEADER, b",,,,,,", b"#1,,,,,,\x00")
    )
    assert collect_tuples(records_df, "obs_month", "data_value") == [
        (None, None),
        ("#1", "\x00"),
        ("time", "data_value"),
    ]


def test_corrupt_lines_are_quarantined_without_affecting_adjacent_lines(
    spark, tmp_path
):
    valid_line = b"1,2,3,4,5,6,7"
    malformed = [
        b"1,2,3",
        b"1,2,3,4,5,6,7,",
        b'1,"2,3,4,5,6,7',
        b'1,"2"x,3,4,5,6,7',
        b'1,2"x,3,4,5,6,7',
    ]
    undecodable = [b"1,\xb0 ,3,4,5,6,7", b"1,2,3,4,5,6,\xb0", b"1,\xff,3,4,5,6,7"]
    lines_df = read_download(
        spark,
        tmp_path,
        *(
            line
            for bad_line in malformed + undecodable
            for line in (bad_line, valid_line)
        ),
    )
    assert (
        collect_tuples(
            indicator_csv.accepted_records(lines_df), "obs_month", "data_value"
        )
        == [("1", "7")] * 8
    )
    assert (
        collect_tuples(indicator_csv.rejected_lines(lines_df), "problem")
        == [("malformed",)] * 5 + [("undecodable",)] * 3
    )


def test_long_labels_are_not_truncated(spark, tmp_path):
    label = '똠",' * 200_000
    line = '1,"{}",3,4,5,6,7'.format(label.replace('"', '""')).encode("cp949")
    assert collect_tuples(
        indicator_csv.accepted_records(read_download(spark, tmp_path, line)),
        "stat_name",
    ) == [(label,)]


def test_decodes_all_double_byte_cp949_codes_across_multiple_blocks(spark, tmp_path):
    codes = [
        bytes([lead, trail])
        for lead in range(0x80, 0x100)
        for trail in range(0x30, 0x100)
    ]
    records = (b"%s,%s,,,,," % (code.hex().encode(), code) for code in codes)
    lines_df = read_download(spark, tmp_path, *records, block_bytes=2**16)
    expected = [(code.hex(), code.decode("cp949", "replace")) for code in codes]
    assert lines_df.count() == len(codes)
    assert collect_tuples(
        indicator_csv.accepted_records(lines_df), "obs_month", "stat_name"
    ) == [(code, text) for code, text in expected if "\ufffd" not in text]


def test_ingest_accounts_for_every_line(any_book):
    accepted, rejected = reference_parse_csv(any_book)
    assert (
        Counter(collect_tuples(any_book.run(intake.indicator_csv_ingest))) == accepted
    )
    assert (
        Counter(
            row.file_name
            for row in any_book.run(intake.indicator_rejected_lines).collect()
        )
        == rejected
    )


def test_reconciliation_covers_raw_file_tables(small_book):
    report_df, (accepted, rejected) = small_book.run(
        market.raw_file_reconciliation
    ), reference_parse_csv(small_book)
    sizes_sql = (
        "SELECT file_name, octet_length(content) FROM indicator_files UNION ALL "
    )
    sizes_sql += "SELECT series_name, strlen(content) FROM housing_files"
    assert collect_tuples(report_df, "file_name", "size") == sorted(
        small_book.database.sql(sizes_sql).fetchall()
    )
    totals_df = report_df.filter("table_name = 'indicator_files'").selectExpr(
        "sum(n_usable) AS a", "sum(n_unusable) AS b"
    )
    assert collect_tuples(totals_df) == [(accepted.total(), rejected.total())]


def test_stream_processes_each_download_exactly_once(any_book):
    values_by_key = {}
    for (_, key, _, code, *_, text), count in reference_parse_csv(any_book)[0].items():
        if (
            code
            and re.fullmatch("20[0-9]{2}(0[1-9]|1[0-2])", key or "")
            and re.fullmatch(r" *-?[0-9.]+ *", text or "")
        ):
            values_by_key.setdefault((code, month(int(key))), []).extend(
                [float(text)] * count
            )
    expected = sorted(
        (*key, max(values), len(values)) for key, values in values_by_key.items()
    )
    assert collect_tuples(any_book.run(replay.stream_indicator_files)) == expected


def test_empty_input_returns_no_rows(empty_book):
    assert empty_book.run(intake.indicator_csv_ingest).isEmpty()
    assert empty_book.run(replay.stream_indicator_files).isEmpty()
