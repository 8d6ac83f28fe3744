"""Tests that dashboard pages stay in sync with the published serving records."""

from pathlib import Path

from tests import awkward
from tests.builders import (
    InputTables,
    make_triage_action,
    make_cardholder,
    make_messages,
    make_transaction,
)
from tests.comparison import assert_matches_spec, collect_by_key, collect_records
from tillwatch.plans.dashboard.live_pages import refresh_live_dashboard
from tillwatch.sources.tables import Table

PAGE_REPORTS = {
    "headline": "kpis_by_date_range",
    "queue": "ranked_alert_queue",
    "city": "city_rollup",
    "customer": "customer_profiles",
}


def test_each_page_matches_its_report_on_serving_records(
    spark, inputs, output_dir, tmp_path
):
    tables = awkward.generate_input_tables()
    rows = collect_by_key(
        refresh_live_dashboard(spark, inputs.add(**tables), output_dir), "page", "item"
    )
    published_df = Table(spark, f"{output_dir}/serving_records").read()
    assert_matches_spec(published_df, "publish_serving_records", inputs.path)
    served_data_dir = InputTables(tmp_path / "served").add(
        **tables | {"served_txns": collect_records(published_df)}
    )
    for page, report in PAGE_REPORTS.items():
        assert_matches_spec(
            Table(spark, f"{output_dir}/dashboard/{page}").read(),
            report,
            served_data_dir,
        )
    for page in ("city", "customer"):
        for metric in ("transactions", "alerts"):
            total = sum(row[metric] for row in rows.values() if row["page"] == page)
            assert total == rows["headline", "all"][metric]


def test_refresh_shows_new_alerts_and_applies_triage_actions_without_rescoring(
    spark, inputs, output_dir
):
    def refresh_and_get_alerts(**new_records):
        pages_df = refresh_live_dashboard(spark, inputs.add(**new_records), output_dir)
        rows = collect_by_key(pages_df, "page", "item")
        return rows["headline", "all"]["alerts"], [
            item for page, item in rows if page == "queue"
        ]

    def list_output_paths():
        return {
            path.relative_to(output_dir).parts for path in Path(output_dir).rglob("*")
        }

    inputs.add(cardholders=[make_cardholder()], **awkward.generate_model_tables())
    assert refresh_and_get_alerts(
        txn_messages=make_messages([make_transaction("small")])
    ) == (0, [])
    assert refresh_and_get_alerts(
        txn_messages=make_messages([make_transaction("large", 0, 900.0)], 2)
    ) == (1, ["large"])
    paths_before = list_output_paths()
    assert (
        refresh_and_get_alerts() == (1, ["large"])
        and list_output_paths() == paths_before
    )
    assert refresh_and_get_alerts(
        triage_actions=[make_triage_action(1, "large", "resolved")]
    ) == (1, [])
    written_tables = {table for table, *_ in list_output_paths() - paths_before}
    assert written_tables == {"triage_states", "serving_records", "dashboard"}
