"""Tests for assembling, validating and parsing pulls. The malformed response bodies are synthetic."""

from spendloom.functions.meta import ConversionActionRules
from spendloom.plans import ingest
from spendloom.sources.pulls import assemble_pulls
from spendloom.sources.report_bodies import FORMATS, LinkedInFormat, MetaFormat
from tests.rows import (
    march_timestamp,
    google_row,
    make_linkedin_row,
    march_date,
    meta_row,
    page,
    values,
)


def test_verdict_reports_first_validation_failure(landing, warehouse):
    valid_row = google_row(9, 1)
    invalid_row = google_row(9, 1, clicks="n/a")
    pulls = {
        "good": [
            page("google", [valid_row, valid_row], page_no=page_no, page_count=2)
            for page_no in (1, 2, 2)
        ],
        "failed": [
            page("google", [], page_no=3, page_count=4, status="error", error="later"),
            page("google", [], page_no=2, page_count=4, status="error", error="quota"),
        ],
        "incomplete": [
            page("google", [invalid_row], page_no=page_no, page_count=2)
            for page_no in (1, 1, 3)
        ],
        "malformed": [
            page("google", [invalid_row], page_count=2),
            page("google", [], page_no=2, body="[{"),
        ],
        "bad_measure": [page("google", [valid_row, invalid_row])],
    }
    landing.add(
        "report_pages",
        *(
            record | {"pull_id": n}
            for n, pages in enumerate(pulls.values())
            for record in pages
        ),
    )
    result = landing.run(ingest.validate_pulls, warehouse_dir=warehouse.root.path)
    assert values(result, "pull_id", "verdict", "pages", "error", "row_count") == [
        (0, "good", 2, None, 4),
        (1, "failed", 2, "quota", None),
        (2, "incomplete", 2, None, None),
        (3, "malformed", 2, None, None),
        (4, "bad_measure", 1, None, None),
    ]
    quarantined = [
        (verdict, record["body"])
        for verdict, pages in pulls.items()
        for record in pages
        if verdict != "good"
    ]
    assert values(
        warehouse.latest_output("quarantined_pages"), "verdict", "body"
    ) == sorted(quarantined)


def test_validation_checks_platform_schema_and_ignores_unused_fields(landing):
    cases = [
        ("google", '[{"metrics": 5, "campaign": []}]', "good"),
        ("google", "{}", "malformed"),
        ("google", "[{}, null]", "malformed"),
        ("google", "[] []", "malformed"),
        ("google", None, "malformed"),
        ("meta", '{"data": null}', "good"),
        ("meta", '{"data": {}}', "malformed"),
        ("meta", "[]", "malformed"),
        (
            "meta",
            '{"data": [{"actions": [3, {"action_type": "like", "value": "n/a"}]}]}',
            "good",
        ),
        (
            "meta",
            '{"data": [{"actions": [{"action_type": "lead", "value": "n/a"}]}]}',
            "bad_measure",
        ),
        ("linkedin", "{}", "good"),
        ("linkedin", '{"elements": [7]}', "malformed"),
        ("linkedin", '{"elements": [{"costInUsd": "0", "spend": "n/a"}]}', "good"),
        ("linkedin", '{"elements": [{"costInUsd": 0, "spend": "n/a"}]}', "bad_measure"),
        ("billboard", "[]", "malformed"),
    ]
    landing.add(
        "report_pages", *(page(platform, [], body=body) for platform, body, _ in cases)
    )
    verdicts = values(landing.run(ingest.validate_pulls), "pull_id", "verdict")
    assert [verdict for _, verdict in verdicts] == [verdict for _, _, verdict in cases]


def test_rows_are_numbered_across_pages_and_use_first_page_request_metadata(landing):
    last_page = page(
        "google",
        [google_row(11, 3)],
        pull_id=1,
        page_no=3,
        page_count=9,
        account_id="other",
    )
    landing.add(
        "report_pages",
        last_page | {"platform": "meta"},
        page("google", [], pull_id=1, page_no=2, page_count=3),
        page(
            "google",
            [google_row(9, 1), google_row(10, 2)],
            pull_id=1,
            page_count=3,
            account_id=" 1-2 ",
        ),
    )
    rows = values(
        landing.run(ingest.google_report_rows),
        "row_no",
        "account_id",
        "metric_date",
        "spend",
    )
    assert rows == [
        (1, "12", march_date(9), 1),
        (2, "12", march_date(10), 2),
        (3, "12", march_date(11), 3),
    ]
    assert landing.run(ingest.meta_insight_rows).count() == 0


def test_linkedin_parses_dates_and_zeroes_unsupported_conversions(landing):
    leap_day = {"year": 2024, "month": 2, "day": 29}
    rows = [
        make_linkedin_row(
            1,
            dateRange={"start": leap_day},
            conversions=1,
            opens="2",
            conversionValue=5,
        ),
        make_linkedin_row(2, dateRange=leap_day | {"month": 3}),
        make_linkedin_row(3, dateRange={"start": leap_day | {"day": 30}, **leap_day}),
    ]
    landing.add(
        "report_pages",
        page("linkedin", rows),
        page("linkedin", rows[:1], conversions_supported=False),
    )
    result = values(
        landing.run(ingest.linkedin_analytics_rows),
        "spend",
        "conversions",
        "conversion_value",
        "metric_date",
    )
    assert [(*row[:3], str(row[3])) for row in result] == [
        (1, 0, 0, "2024-02-29"),
        (1, 3, 5, "2024-02-29"),
        (2, 0, 0, "2024-03-29"),
        (3, 0, 0, "None"),
    ]


def test_conversion_rules_can_be_overridden(landing):
    actions = [
        {"action_type": "app_install", "value": "3"},
        {"action_type": "lead", "value": "1"},
    ]
    landing.add(
        "report_pages",
        page("meta", [meta_row(9, 1, actions=actions)]),
        page("linkedin", [make_linkedin_row(1, conversions=4, opens=9)]),
    )
    formats = {
        **FORMATS,
        "meta": MetaFormat(ConversionActionRules(["install"])),
        "linkedin": LinkedInFormat(["conversions"]),
    }
    pulls = assemble_pulls(landing.read("report_pages"), formats=formats)
    assert values(pulls.rows_of(pulls.good()), "platform", "conversions") == [
        ("linkedin", 4),
        ("meta", 3),
    ]


def test_restatement_history_adds_version_only_when_metrics_change(landing):
    restatements = [(10, 1), (11, 1), (12, 2), (12, 1)]
    landing.add(
        "report_pages",
        *(
            page("meta", [meta_row(9, spend)], fetched_at=march_timestamp(day))
            for day, spend in restatements
        ),
    )
    history = landing.run(ingest.restatement_history).where(
        "metric_date = '2024-03-09'"
    )
    assert values(history, "version", "spend", "valid_from", "valid_to") == [
        (1, 1, march_timestamp(10), march_timestamp(12)),
        (2, 2, march_timestamp(12), march_timestamp(12)),
        (3, 1, march_timestamp(12), None),
    ]


def test_sync_health_counts_consecutive_failures(landing):
    histories = {
        "recovered": "xxox" + "xxo",
        "failing": "oxxxoxx",
        "never": "xx",
        "fine": "o",
    }
    landing.add(
        "report_pages",
        *(
            page(
                "meta",
                [],
                account_id=account,
                status="ok" if outcome == "o" else "error",
            )
            for account, outcomes in histories.items()
            for outcome in outcomes
        ),
    )
    columns = (
        "account_id",
        "pulls",
        "good_pulls",
        "last_verdict",
        "current_failures",
        "longest_failures",
    )
    assert values(landing.run(ingest.sync_health), *columns) == [
        ("failing", 7, 2, "failed", 2, 3),
        ("fine", 1, 1, "good", 0, 0),
        ("never", 2, 0, "failed", 2, 2),
        ("recovered", 7, 2, "good", 0, 3),
    ]


def test_incremental_validation_skips_pulls_fetched_before_start_date(
    landing, warehouse
):
    fetch_times = {1: march_timestamp(14, 23, 59), 2: march_timestamp(15)}
    failed_pages = (
        page("meta", [], pull_id=pull_id, fetched_at=fetched_at, status="error")
        for pull_id, fetched_at in fetch_times.items()
    )
    landing.add("report_pages", *failed_pages)
    verdicts = landing.run(
        ingest.validate_pulls, since=march_date(15), warehouse_dir=warehouse.root.path
    )
    assert (
        values(verdicts, "pull_id")
        == values(warehouse.latest_output("quarantined_pages"), "pull_id")
        == [2]
    )
