"""Test column expressions against hand-computed values. Malformed JSON and unusual IDs are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, parse_json

from spendloom.functions import (
    dates,
    documents,
    ids,
    linkedin,
    measures,
    meta,
    presets,
    text,
    youtube,
)
from tests.rows import evaluate, march_date


def assert_expression_results(spark, expression, cases, input_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate(spark, expression, list(cases), input_type), strict=True
            )
        )
        == cases
    )


def test_trim_whitespace_strips_unicode_whitespace(spark):
    assert_expression_results(
        spark, text.trim_whitespace("x"), {"\t a b 　\n": "a b", "​a": "​a", None: None}
    )


def test_trim_and_unquote_removes_one_pair_of_matching_quotes(spark):
    cases = {
        "' a' ": "a",
        '""a""': '"a"',
        "'a\"": "'a\"",
        "'": "'",
        "''": "",
        '"a\nb"': "a\nb",
        None: "",
    }
    assert_expression_results(spark, text.trim_and_unquote("x"), cases)


@pytest.mark.parametrize(
    ("source", "cases"),
    [
        ("google", {" 111-222-3333\n": "1112223333", "a:b": "a:b", None: ""}),
        (
            "meta",
            {
                "ACT_42": "42",
                "act_act_1": "act_1",
                "act_ 7": "7",
                "x:act_9": "act_9",
                "act_": "",
            },
        ),
        (
            "linkedin",
            {"urn:li:sponsoredAccount:042 ": "042", "act_1-2": "act_1-2", "a:": ""},
        ),
    ],
)
def test_account_ids_are_normalized_per_source(spark, source, cases):
    assert_expression_results(spark, ids.normalize_account_id(lit(source), "x"), cases)


def test_source_filter_maps_unknown_sources_to_linkedin(spark):
    assert_expression_results(
        spark,
        ids.normalize_source_filter("x"),
        {" META ": "meta", "ga4": "ga4", "google_ads": "linkedin"},
    )


def test_date_parsing_rejects_invalid_and_incomplete_dates(spark):
    invalid = dict.fromkeys(
        ["2024-02-30", "2024-2", "2024-2-3", "2024-02-03\n", "0000-01-01", "", None]
    )
    assert_expression_results(
        spark, dates.parse_iso_date("x"), {"2024-02-29": date(2024, 2, 29), **invalid}
    )
    assert_expression_results(
        spark,
        dates.parse_compact_date("x"),
        {"20240229": date(2024, 2, 29), "20230229": None, "202402290": None, **invalid},
    )
    assert_expression_results(
        spark,
        dates.parse_date_prefix("x"),
        {"2024-03-01T23:00:00-08": march_date(1), " 2024-03-01": None},
    )


def test_presets_resolve_relative_to_as_of_date():
    ranges = {
        name: presets.resolve_preset(name, march_date(15))
        for name in (" last-7-days ", "THIS_MONTH", "LAST_MONTH", "")
    }
    assert [(date_range.start, date_range.end) for date_range in ranges.values()] == [
        (march_date(9), march_date(15)),
        (march_date(1), march_date(15)),
        (date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 2, 15), march_date(15)),
    ]
    with pytest.raises(ValueError, match="LAST_14_DAYS"):
        presets.resolve_preset("LAST_14_DAYS", march_date(15))


def test_preset_bounds_matches_resolve_preset_for_every_day_of_leap_year(spark):
    cases = [
        (name, date(2023, 12, 31) + timedelta(offset))
        for name in presets.PRESETS
        for offset in range(368)
    ]
    df = spark.createDataFrame(cases, "name string, as_of date").withColumns(
        presets.preset_bounds("name", "as_of")
    )
    for row in df.collect():
        assert presets.DateRange(
            row.range_start, row.range_end
        ) == presets.resolve_preset(row.name, row.as_of)


def test_empty_measures_parse_as_zero_and_invalid_measures_as_null(spark):
    invalid = dict.fromkeys(["n/a", "1,204", "NaN", " ", "1e30"])
    assert_expression_results(
        spark,
        measures.parse_count(col("x")),
        {"3.9999999": 3, "-3.9": -3, "1e3": 1000, "": 0, **invalid},
    )
    rounding_cases = {
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
    }
    assert_expression_results(
        spark, measures.amount(col("x")), {None: 0, **rounding_cases, **invalid}
    )


def test_typed_json_requires_single_complete_json_value(spark):
    cases = {' {"a": 1}\n': "1", '{"a": 1, "a": 2}': "2", '{"a": [1.50]}': "[1.5]"}
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1',
        "[1]",
        "",
        None,
    ]
    df = spark.createDataFrame([(body,) for body in [*cases, *invalid]], "body string")
    parsed_df = documents.with_typed_json(
        df, "document", "body", "struct<a string>"
    ).select("body", "document.a")
    assert dict(map(tuple, parsed_df.collect())) == cases | dict.fromkeys(invalid)


def test_first_present_value_skips_numeric_zero_but_keeps_string_zero(spark):
    expression = documents.first_present_value(parse_json("x"), parse_json(lit("7")))
    assert_expression_results(
        spark,
        expression,
        {
            "0": "7",
            "0.00": "7",
            "0e0": "7",
            '""': "7",
            "null": "7",
            None: "7",
            '"0"': "0",
            "2": "2",
        },
    )


def test_canonical_json_is_compact_sorted_and_minimally_escaped(spark):
    payloads = [
        {},
        {"b": [" x", "y"], "a": None, "B": True, "n": -12345678901234567890},
        {"\U0001f600": 1, "～": 2, "a b": 3, "a": 4, 'a"': 5},
        {"text": 'é/\u007f"\\ \n\t\b\x1f\x0b \\u001F \\\x1a'},
    ]
    df = spark.createDataFrame(
        [(json.dumps(p, indent=2),) for p in payloads], "x string"
    )
    actual = [
        row.written
        for row in documents.with_canonical_json(df, "written", "x").collect()
    ]
    assert actual == [
        json.dumps(p, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        for p in payloads
    ]


def test_meta_conversion_total_excludes_engagement_actions(spark):
    actions = [
        ("purchase", "2"),
        ("omni_purchase", "2"),
        ("LEAD", "1"),
        ("link_click", "n/a"),
        ("onsite_conversion.post_unlike", "4"),
        ("app_install", "3"),
        (None, "8"),
        None,
    ]
    inputs = [actions, [], None, [("lead", "n/a")]]
    schema = "array<struct<action_type string, value string>>"
    assert evaluate(
        spark, meta.ConversionActionRules().total(col("x")), inputs, schema
    ) == [5, 0, 0, None]
    assert evaluate(
        spark,
        meta.ConversionActionRules(["install"], []).total(col("x")),
        inputs,
        schema,
    ) == [3, 0, 0, 0]


def test_meta_status_codes_map_to_labels(spark):
    assert_expression_results(
        spark,
        meta.account_status_label("x"),
        {1: "ACTIVE", 101: "CLOSED", 55: "55", 0: "", None: ""},
        "int",
    )


def test_schedule_dates_parse_from_numeric_epoch_millis_or_complete_date_parts(spark):
    cases = {
        "1704067199999": "2023-12-31",
        '{"year": 2024, "month": 2, "day": 30}': "2024-02-30",
        **dict.fromkeys(
            ['"1704067200000"', "0", "-5", "true", "1e300", '"always"', None], ""
        ),
        **dict.fromkeys(
            ['{"year": 2024, "month": 2}', '{"year": "2024", "month": 2, "day": 3}'], ""
        ),
        '{"year": 2024, "month": 0, "day": 3}': "",
    }
    assert_expression_results(
        spark, linkedin.parse_schedule_date(parse_json("x")), cases
    )


def test_extract_media_urns_matches_whole_string_values_at_any_depth(spark):
    post = {
        "urn:li:video:key": 1,
        "a": [
            "\turn:li:video:1 ",
            {"b": 'see "urn:li:video:2"', "c": [["urn:li:digitalmediaAsset:3"]]},
        ],
        "d": ["URN:li:video:4", "urn:li:share:5", "urn:li:video:1", "urn:li:VIDEO:1"],
        "long": '\\"' * 100_000,
    }
    (urns,) = evaluate(
        spark,
        linkedin.extract_media_urns(parse_json("x")),
        [json.dumps(post).replace("v", "\\u0076")],
    )
    assert sorted(urns) == [
        "urn:li:VIDEO:1",
        "urn:li:digitalmediaAsset:3",
        "urn:li:video:1",
    ]


def test_youtube_ids_are_extracted_from_supported_url_formats(spark):
    cases = {
        " abcdefghij-\n": "abcdefghij-",
        "youtu.be/abcdefghijkXYZ": "abcdefghijk",
        "https://youtube.com/watch?v=AAAAAAAAAAA&prev=BBBBBBBBBBB&v=short": "BBBBBBBBBBB",
        "youtu.be/x youtube.com/shorts/CCCCCCCCCCC youtube.com/embed/DDDDDDDDDDD": "CCCCCCCCCCC",
        **dict.fromkeys(
            [
                "short",
                "abcdefghijkl",
                "YOUTU.BE/abcdefghijk",
                "youtube.com/watch?\nv=AAAAAAAAAAA",
                None,
            ]
        ),
    }
    assert_expression_results(spark, youtube.video_id("x"), cases)
