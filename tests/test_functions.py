"""Tests for column expressions using hand-picked synthetic strings."""

import json
from datetime import date, datetime

from pyspark.sql.functions import col, format_string
from pyspark.sql.types import StructType

from starsift.functions.dates import day_of, epoch_seconds, iso_year, time_of
from starsift.functions.json_text import (
    is_json_object,
    is_flat_record,
    json_type,
    parse_object,
)
from starsift.functions.places import normalize_city, title_case_city
from starsift.functions.text import list_labels, or_missing, words
from tests.support import create_df


def assert_function_outputs(spark, function, cases: dict) -> None:
    input_df = create_df(spark, "text string", zip(cases))
    assert dict(input_df.select("text", function(col("text"))).collect()) == cases


def test_normalize_city(spark):
    cases = {
        "New Orleans": "New orleans",
        "St. Pete Beach": "St pete",
        "Land O' Lakes": "Land o lakes",
        "Wilkes-Barre": "Wilkesbarre",
        "Tampa, FL 33602": "Tampa",
        "Reno/Sparks": "Renosparks",
        "Park City": "Park",
        " Park City": "",
        "29 Palms": "palms",
        "Salt City North": "Salt  north",
        "KING   OF PRUSSIA": "King of prussia",
        "MONTRÉAL": "Montréal",
        "Oak\N{NO-BREAK SPACE}Park\t": "Oak",
        "A;B": "A;b",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, normalize_city, cases)


def test_title_case_city(spark):
    cases = {
        "ST. ELM-VALE twp": "St Elmvale Twp",
        " 29  palms ": "29  Palms",
        "- <élan>\tpark": " Élan\tpark",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, title_case_city, cases)


def test_day_of(spark):
    valid = [
        f" 2020-02-29{suffix}"
        for suffix in ("", " 23:59:59", "T01:00:00", ", 2019-01-01")
    ]
    invalid = [
        "2021-02-29",
        "2020",
        "2020-2-9",
        "\t2020-02-29",
        "02/29/2020",
        "None",
        "",
        None,
    ]
    assert_function_outputs(
        spark, day_of, dict.fromkeys(valid, date(2020, 2, 29)) | dict.fromkeys(invalid)
    )


def test_time_of(spark):
    invalid = [
        f"2021-03-14{suffix}"
        for suffix in ("", "T02:30:00", " 24:00:00", " 02:30:00\n")
    ]
    valid = {" 2021-03-14 02:30:00 ": datetime(2021, 3, 14, 2, 30)}
    assert_function_outputs(spark, time_of, valid | dict.fromkeys(invalid))


def test_epoch_seconds_ignores_daylight_saving_time(spark):
    cases = {"1970-01-01 00:00:01": 1, "2021-03-14 00:00:00": 1615680000}
    cases["2021-03-15 00:00:00"] = 1615680000 + 86_400
    assert_function_outputs(spark, lambda text: epoch_seconds(time_of(text)), cases)


def test_iso_year(spark):
    assert_function_outputs(
        spark,
        lambda text: iso_year(day_of(text)),
        {"2021-01-01": 2020, "2019-12-30": 2020},
    )


def test_list_labels(spark):
    assert_function_outputs(
        spark, list_labels, {" A b, a B,,None ,c, ": ["a b", "c"], "": [], None: None}
    )


def test_words(spark):
    assert_function_outputs(
        spark,
        words,
        {"Don't 2x CRÊPE\n寿司!": ["don", "t", "x", "crêpe", "寿司"], "1": []},
    )


def test_or_missing(spark):
    assert_function_outputs(
        spark, or_missing, {"None": "NA", None: "NA", "none": "none", "": ""}
    )


def test_is_json_object(spark):
    objects = ["{}", ' {"a": [1, {"b": null}]}\t', '{"mark":1}', '{"a":1,"a":2}']
    non_objects = ["", "7", "null", "[{}]", "{} x", "{}{}", "{},{}", "{}]", None]
    non_objects += ['{"a":1,}', '{"a":NaN}']
    assert_function_outputs(
        spark,
        is_json_object,
        dict.fromkeys(objects, True) | dict.fromkeys(non_objects, False),
    )


def test_is_flat_record_rejects_malformed_lines(spark):
    schema = StructType.fromDDL("a string, b double, c struct<d: string>")
    line = r'{"a": "é\"\u00e9\n","b":-10.5e3, "c":{"d":null}}'
    # Simulate corruption by inserting, replacing or deleting one character at each position.
    mutated_lines = {
        line[:position] + character + line[position + num_removed :]
        for position in range(len(line) + 1)
        for character in ("", *'{}[]",:\\ \t0-.ad')
        for num_removed in (0, 1)
    }
    long_line = json.dumps({"a": "é\n" * 100_000})
    lines_df = create_df(spark, "text string", zip([long_line, *mutated_lines]))
    accepted = [
        text for (text,) in lines_df.filter(is_flat_record("text", schema)).collect()
    ]
    assert line in accepted and long_line in accepted
    for record in map(json.loads, accepted):
        assert set(record) <= set(schema.names) and set(record.get("c") or ()) <= {"d"}


def test_json_type(spark):
    def infer_type(text):
        return json_type(
            parse_object(format_string('{"v":%s}', text), "v variant")["v"]
        )

    cases = {
        "-0": "long",
        str(2**63 - 1): "long",
        str(2**63): "double",
        "1.0": "double",
    }
    cases |= {
        "1e2": "double",
        '"1"': "string",
        "true": "boolean",
        "{}": "struct",
        "[]": "array",
    }
    assert_function_outputs(spark, infer_type, cases | {"null": None})
