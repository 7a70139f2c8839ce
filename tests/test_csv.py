"""Test runner CSV ingestion and prediction export."""

import csv
import math
import re
from pathlib import Path

import pytest

from formbook.plans.forecasts import export_predictions_csv
from formbook.plans.history import ingest_runner_csv
from formbook.plans.market import fair_odds
from formbook.schema import RUNNER_FIELDS, SchemaError
from formbook.sources.deliveries import IngestionStore
from formbook.sources.runner_csv import accepted_rows, rejected_lines
from formbook.sources.versions import latest_version_path
from formbook.streaming.ingest import watch_csv_folder
from tests.support import read_rows, settings, write_tables

HEADER = "race_id,horse,prize,finish_position"

# Synthetic CSV lines, most deliberately malformed, mapped to the expected reject reason (None if valid).
LINES = {
    "1,Plain,10.5,1": None,
    '+2,"Say ""Go"", Jo",1e3,"2"': None,
    '3, padded ,.5,"NA"': None,
    "4,NA ,5.,null": None,
    f'5,"{'long, ""name"" ' * 4000}",,': None,
    HEADER: "header",
    "": "field_count",
    "6,Short,1": "field_count",
    "6,Long,1,1,1": "field_count",
    '6,"Unclosed,1,1': "field_count",
    '6,"Closed" early,1,1': "field_count",
    '6,Bare " quote,1,1': "field_count",
    "7,Fraction,5/2,1": "bad_number",
    "7,Infinite,Infinity,1": "bad_number",
    "7,Overflow,1e999,1": "bad_number",
    "7,Suffix,1d,1": "bad_number",
    "7,Spaced, 1,1": "bad_number",
    "7.0,Decimal key,1,1": "bad_number",
    "7,Too large,1,3000000000": "bad_number",
    ",,x,1": "bad_number",
    ",No race,1,1": "missing_key",
    '8,"",1,1': "missing_key",
}


def write_csv_lines_table(data_dir, **files):
    rows = [
        {"file_name": name, "line_text": text}
        for name, lines in files.items()
        for text in lines
    ]
    return write_tables(data_dir, csv_lines=rows)


def reference_parse_line(header, line):
    """Parse a line with the ``csv`` module and return its reject reason and typed values."""
    columns = next(csv.reader([header]))
    null_row = dict.fromkeys(RUNNER_FIELDS)
    if line == header:
        return "header", null_row
    try:
        fields = next(csv.reader([line], strict=True), [])
    except csv.Error:
        return "field_count", null_row
    if len(fields) != len(columns):
        return "field_count", null_row
    row = dict(null_row)
    for name, dtype in RUNNER_FIELDS.items():
        text = fields[columns.index(name)] if name in columns else ""
        if text in ("", "NA", "NaN", "null"):
            continue
        try:
            row[name] = {"string": str, "double": float}.get(dtype, int)(text)
        except ValueError:
            return "bad_number", null_row
        if dtype != "string" and (
            re.search(r"[^-+.\deE]", text) or not math.isfinite(row[name])
        ):
            return "bad_number", null_row
    return (
        ("missing_key", null_row)
        if row["race_id"] is None or row["horse"] is None
        else (None, row)
    )


def test_parsing_matches_stdlib_csv_module(spark, medium_data):
    headers, expected = {}, []
    for line in sorted(
        read_rows(medium_data, "csv_lines"), key=lambda row: row["line_id"]
    ):
        if line["file_name"] in headers:
            reason, row = reference_parse_line(
                headers[line["file_name"]], line["line_text"]
            )
            expected.append(
                dict(
                    line_id=line["line_id"],
                    file_name=line["file_name"],
                    reject_reason=reason,
                    **row,
                )
            )
        headers.setdefault(line["file_name"], line["line_text"])
    assert (
        ingest_runner_csv(spark, medium_data).orderBy("line_id").toArrow().to_pylist()
        == expected
    )


def test_malformed_lines_are_quarantined_with_reject_reason(spark, tmp_path):
    data_dir = write_csv_lines_table(tmp_path / "in", only=[HEADER, *LINES])
    loaded = (
        ingest_runner_csv(spark, data_dir, output=tmp_path).orderBy("line_id").collect()
    )
    assert [row.reject_reason for row in loaded] == list(LINES.values())
    assert [
        (row.race_id, row.horse, row.prize, row.finish_position) for row in loaded[:5]
    ] == [
        (1, "Plain", 10.5, 1),
        (2, 'Say "Go", Jo', 1000.0, 2),
        (3, " padded ", 0.5, None),
        (4, "NA ", 5.0, None),
        (5, 'long, "name" ' * 4000, None, None),
    ]
    assert all(row[name] is None for row in loaded[5:] for name in RUNNER_FIELDS)

    stored_df = IngestionStore(spark, f"{tmp_path}/deliveries").lines()
    assert accepted_rows(stored_df).count() == 5
    quarantine = {
        row.line_text: row.reject_reason for row in rejected_lines(stored_df).collect()
    }
    assert quarantine == {text: reason for text, reason in LINES.items() if reason}


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    data_dir = write_csv_lines_table(
        tmp_path,
        plain=["race_id,horse,age", "1,A,3"],
        shuffled=[',"age",horse,note,race_id,horse', "0,3,A,ignored,1,B"],
        broken=['race_id,"horse', "1,A"],
        empty=["race_id,horse"],
    )
    rows = ingest_runner_csv(spark, data_dir).collect()
    loaded = {
        row.file_name: (row.reject_reason, row.race_id, row.horse, row.age)
        for row in rows
    }
    assert loaded == {
        "plain": (None, 1, "A", 3),
        "shuffled": (None, 1, "A", 3),
        "broken": ("field_count", *[None] * 3),
    }


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    input_dir = tmp_path / "in box"
    (input_dir / "2020").mkdir(parents=True)
    (input_dir / "2020" / "a+b 100%.csv").write_text(
        "race_id,horse\r\n" + "".join(f"{n},H{n}\r\n" for n in range(3000))
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        loaded = (
            ingest_runner_csv(spark, {}, csv_folder=str(input_dir))
            .orderBy("line_id")
            .collect()
        )
    assert [(row.file_name, row.race_id, row.horse) for row in loaded] == [
        ("2020/a+b 100%.csv", n, f"H{n}") for n in range(3000)
    ]


def test_ingestion_is_idempotent(spark, tmp_path):
    initial_dir = write_csv_lines_table(
        tmp_path / "first", a=[HEADER, "1,A,1,1", "1,A,1,1"]
    )
    combined_dir = write_csv_lines_table(
        tmp_path / "both", a=[HEADER, "1,A,1,1", "1,A,1,1"], b=[HEADER, "2,B,1,1"]
    )
    output_dir = tmp_path / "out"
    assert ingest_runner_csv(spark, initial_dir, output=output_dir).count() == 2
    assert ingest_runner_csv(spark, combined_dir, output=output_dir).count() == 3
    # Simulate the second load failing just before it commits.
    Path(latest_version_path(spark, f"{output_dir}/deliveries"), "_SUCCESS").unlink()
    assert ingest_runner_csv(spark, combined_dir, output=output_dir).count() == 3
    assert ingest_runner_csv(spark, combined_dir, output=output_dir).count() == 3


def test_streaming_ingestion_resumes_after_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join([HEADER, *LINES]) + "\n")
    (input_dir / "b.csv").write_text(HEADER + "\n")
    assert (
        watch_csv_folder(
            spark, input_dir, output=tmp_path / "out", files_per_batch=1
        ).count()
        == 2
    )
    (input_dir / "c.csv").write_text("horse,race_id\nA,1\nB,1\n")
    counts = (
        watch_csv_folder(spark, input_dir, output=tmp_path / "out")
        .orderBy("file_name")
        .collect()
    )
    assert [tuple(row) for row in counts] == [
        ("a.csv", 5, 5, 1, 6, 8, 2),
        ("b.csv", 0, 0, 0, 0, 0, 0),
        ("c.csv", 2, 1, 0, 0, 0, 0),
    ]


def load_file(spark, base_dir, source_type, text, **options):
    """Ingest ``text`` as a.csv from a table, folder or stream; return each stored line's reject reason or horse."""
    input_dir = base_dir / "inbox"
    output_dir = base_dir / "out"
    input_dir.mkdir(exist_ok=True)
    (input_dir / "a.csv").write_text(text, encoding="utf-8")
    if source_type == "table":
        ingest_runner_csv(
            spark,
            write_csv_lines_table(base_dir / str(hash(text)), a=text.splitlines()),
            output=output_dir,
            **options,
        )
    elif source_type == "folder":
        ingest_runner_csv(
            spark, {}, csv_folder=str(input_dir), output=output_dir, **options
        )
    else:
        watch_csv_folder(spark, input_dir, output=output_dir, **options)
    stored_df = (
        IngestionStore(spark, f"{output_dir}/deliveries").lines().orderBy("line_id")
    )
    return [row.reject_reason or row.horse for row in stored_df.collect()]


@pytest.mark.parametrize("way", ["table", "folder", "stream"])
def test_source_files_must_be_append_only(spark, tmp_path, way):
    assert load_file(spark, tmp_path, way, "race_id,horse\n1,A\n") == ["A"]
    for _ in range(2):
        assert load_file(spark, tmp_path, way, "race_id,horse\n1,A\n1,A\n2\n") == [
            "A",
            "A",
            "field_count",
        ]
    with pytest.raises(ValueError, match="has changed"):
        load_file(spark, tmp_path, way, "race_id,horse\n1,B\n1,A\n2\n3,C\n")


@pytest.mark.parametrize(
    ("strip_marks", "expected"), [(False, ["missing_key"] * 2), (True, ["A", "B"])]
)
@pytest.mark.parametrize("way", ["table", "folder", "stream"])
def test_bom_handling_is_consistent_across_source_types(
    spark, tmp_path, way, strip_marks, expected
):
    assert (
        load_file(
            spark,
            tmp_path,
            way,
            "\ufeffrace_id,horse\r\n1,A\r\n1,B",
            strip_marks=strip_marks,
        )
        == expected
    )


def test_downstream_jobs_read_latest_ingested_record(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, lines in (("z.csv", "1,B,4\n1,A,2\n"), ("a.csv", "1,A,12\n")):
        (input_dir / name).write_text("race_id,horse,starting_price\n" + lines)
        ingest_runner_csv(spark, {}, csv_folder=str(input_dir), output=tmp_path)
    odds_rows = (
        fair_odds(spark, {"race_results": tmp_path / "deliveries"})
        .orderBy("horse")
        .collect()
    )
    assert [row.market_prob for row in odds_rows] == pytest.approx([0.25, 0.75])


def test_job_reads_csv_with_legacy_headers(spark, tmp_path):
    csv_path = tmp_path / "history.csv"
    csv_path.write_text(
        ",Horse,Race_ID,betfairSP\n0,A,1,2.0\n1,B,1.0,2.5\n\n2,C,1,5.0\n"
    )
    odds_rows = fair_odds(spark, {"race_results": csv_path}).orderBy("horse").collect()
    assert [row.fair_odds for row in odds_rows] == pytest.approx([2.2, 2.75, 5.5])
    assert [row.is_favourite for row in odds_rows] == [True, False, False]


def test_job_rejects_csv_with_malformed_rows_or_missing_columns(spark, tmp_path):
    (tmp_path / "faulty.csv").write_text("race_id,horse,starting_price\n1,A,5/2\n")
    with pytest.raises(ValueError, match="bad_number"):
        fair_odds(spark, {"race_results": tmp_path / "faulty.csv"})
    (tmp_path / "unpriced.csv").write_text("race_id,horse\n1,A\n")
    with pytest.raises(SchemaError, match="starting_price"):
        fair_odds(spark, {"race_results": tmp_path / "unpriced.csv"})


def test_export_round_trips_names_and_overwrites_on_rerun(spark, tmp_path):
    names = [
        "",
        " ",
        '"',
        '""',
        "a,b",
        " a ",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\\",
        '\\"',
        "#x",
        "null",
    ]
    names += ["\ufeffa", "a\0", "\N{HORSE}"]

    def export(subdir, horses):
        rows = [
            {"forecaster": horse, "race_id": 1, "horse": horse, "raw_prob": 0.1}
            for horse in horses
        ]
        exported_df = export_predictions_csv(
            spark, write_tables(tmp_path / subdir, forecasts=rows), output=tmp_path
        )
        return [
            (row.forecaster, row.horse)
            for row in exported_df.orderBy("forecast_id").collect()
        ]

    assert export("first", names) == list(zip(names, names))
    assert export("second", ["only"]) == [("only", "only")]
