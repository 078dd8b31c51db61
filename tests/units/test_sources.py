import numpy as np
import pytest
from pyspark.sql.types import StructType

from modelframe.__main__ import get_jobs, main
from modelframe.plans import passengers
from modelframe.sources.csv_files import parse_lines, read_csv, write_csv
from modelframe.sources.tables import SchemaError, read_table, write_table
from tests.support import output, settings, to_pandas, to_spark

# Synthetic CSV lines, most deliberately malformed, mapped to their expected status and parsed values.
CSV_LINE_CASES = {
    '1,"a, ""b""",2.5e1': ("ok", 1, 'a, "b"', 25.0),
    '+2, é ,"NA"': ("ok", 2, " é ", None),
    '"3","",': ("ok", 3, None, None),
    '4,"' + 'x""' * 20_000 + '",1': ("ok", 4, 'x"' * 20_000, 1.0),
    '5,"open,1': ("bad_shape",),
    '6,mid"dle,1': ("bad_shape",),
    '7,"a"b,1': ("bad_shape",),
    "8,a": ("bad_shape",),
    "9,a,1,": ("bad_shape",),
    " ": ("bad_shape",),
    "NA,a,1": ("bad_value",),
    "1.0,a,1": ("bad_value",),
    "3000000000,a,1": ("bad_value",),
    "10,a,1e999": ("bad_value",),
    "11,a, 1": ("bad_value",),
    "12,a,NaN": ("bad_value",),
}


def test_csv_lines_are_validated_independently(spark):
    raw_lines = ['key,"name",size', *CSV_LINE_CASES, "", "13,a,1"]
    lines_df = to_spark(
        spark,
        file_name=["f"] * (len(raw_lines) - 1) + ["headless"],
        line_no=range(1, len(raw_lines) + 1),
        raw_line=raw_lines,
    )
    parsed_df = parse_lines(
        lines_df,
        StructType.fromDDL("key int, name string, size double, absent int"),
        ["key"],
    )
    actual = {
        row[0]: row[1:]
        for row in parsed_df.select(
            "raw_line", "status", "key", "name", "size", "absent"
        ).collect()
    }
    expected = CSV_LINE_CASES | {"13,a,1": ("bad_shape",)}
    assert actual == {
        line: values + (None,) * (5 - len(values)) for line, values in expected.items()
    }


def test_directory_ingestion_preserves_source_line_numbers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    body = "".join(
        f"{'oops' if line_no == 1700 else line_no},male\r\n"
        for line_no in range(2, 2001)
    )
    (tmp_path / "in" / "long.csv").write_text("passenger_id,sex\r\n" + body, newline="")
    (tmp_path / "in" / "short.csv").write_text("sex,passenger_id\nfemale,2\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        actual = to_pandas(
            passengers.ingest_manifest_files(spark, str(tmp_path / "in"), str(tmp_path))
        )
    assert (
        len(actual) == 2000
        and actual.query("status == 'ok'").eval("line_no == passenger_id").all()
    )
    assert output(tmp_path, "quarantine")[["line_no", "raw_line"]].values.tolist() == [
        [1700, "oops,male"]
    ]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        'say "hi", ok',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        " padded ",
        "007",
        "back\\slash\\",
        '"',
        "#x",
        '\\"',
        "é",
        " ",
        None,
    ]
    numbers = [0.1 + 0.2, 1e-310, -1.7976931348623157e308, *[1.0] * 10]
    df = to_spark(
        spark, text=[*texts, "", "NA"], number=[*numbers, np.nan, np.inf]
    ).select("text", "number", "id")
    write_csv(df, str(tmp_path / "out"))
    actual = (
        read_csv(spark, str(tmp_path / "out"), df.schema, line_breaks_in_fields=True)
        .orderBy("id")
        .collect()
    )
    assert [(row.text, row.number) for row in actual] == [
        *zip(texts, numbers),
        (None, None),
        (None, None),
    ]


def test_csv_schema_inference_ignores_missing_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,t\n1,NA,a\nNA,2.5,\n,,NA\n")
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [("n", "int"), ("x", "double"), ("t", "string")]
    assert list(map(tuple, df.collect())) == [
        (1, None, "a"),
        (None, 2.5, None),
        (None, None, None),
    ]


def test_schema_validation_reports_all_errors(spark, tmp_path):
    write_table(to_spark(spark, age=["old"]), str(tmp_path), "t")
    with pytest.raises(SchemaError, match="age is string, not double; fare is missing"):
        read_table(spark, str(tmp_path), "t", "id int, age double, fare double")


def test_cli_lists_and_runs_jobs(tables, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(get_jobs())
    for job in ("homes.trend_by_type", "homes.redundant_columns"):
        main(
            ["run", job, "--input", str(tables.folder), "--output", str(tmp_path / job)]
        )
        assert len(output(tmp_path / job, "result")) > 0
