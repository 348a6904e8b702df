"""Test running plans and reading views from the command line."""

from decimal import Decimal

import pytest

from orderloom.cli import build_parser, main
from orderloom.plans.registry import PLANS
from tests.support import rows
from tests.support.compare import assert_same_rows
from tests.support.rows import FAILED, NOW, PLACED, PROCESSED, make_event, uid


def test_help_lists_every_plan():
    help_text = build_parser().format_help()
    assert all(name in help_text and plan.__doc__ for name, plan in PLANS.items())


@pytest.mark.parametrize(
    ("options", "status"),
    [([], 0), (["--max-p95-ms", "100"], 1), (["--max-failure-rate", "0.05"], 1)],
)
def test_exit_status_reflects_load_test_results(arrive, options, status):
    samples = [rows.sample(user, 100.0, 201 if user else 503) for user in range(20)]
    assert (
        main(["load_test_report", "--data", arrive(http_samples=samples), *options])
        == status
    )


def test_options_are_passed_to_plan(spark, arrive, output):
    data_dir = arrive(
        outbox_events=[rows.make_outbox_row(n, at=rows.ago(hours=n)) for n in (1, 2)]
    )
    options = [
        "--now",
        "2025-03-17T14:00+01:00",
        "--retention-hours",
        "2",
        "--result",
        output,
    ]
    main(["outbox_cleanup", "--data", data_dir, *options])
    assert_same_rows(spark.read.parquet(output).select("id"), [(uid(1),)])


@pytest.mark.parametrize(
    "asked", [[], [uid("a").upper(), uid("a"), uid("b"), f" {uid('c')}"]]
)
def test_looks_up_payments_by_order_id(spark, arrive, output, asked):
    data_dir = arrive(payments=[rows.payment(order, "SUCCESS") for order in "ac"])
    main(
        [
            "payment_lookup",
            "--data",
            data_dir,
            "--result",
            output,
            "--order-ids",
            *asked,
        ]
    )
    expected = [(uid("a"), True), (uid("b"), False)] if asked else []
    assert_same_rows(spark.read.parquet(output).select("order_id", "found"), expected)


def test_reads_each_view_from_store(spark, arrive, output, tmp_path):
    def read_view(name):
        result_path = str(tmp_path / name)
        main(
            [
                "view",
                name,
                "--store",
                output,
                "--now",
                NOW.isoformat(),
                "--result",
                result_path,
            ]
        )
        return spark.read.parquet(result_path)

    records = [
        make_event(PLACED, 0, "old", rows.ago(minutes=2)),
        make_event(
            PLACED,
            1,
            "new",
            items=[rows.make_line_item("tea", 5), rows.make_line_item("jam")],
        ),
        make_event(PROCESSED, 0, totalPrice="20.00"),
        make_event(FAILED, 0),
    ]
    main(
        ["analytics_views", "--data", arrive(topic_records=records), "--output", output]
    )
    assert_same_rows(read_view("orders-per-minute"), [(uid("new"), NOW, 1)])
    assert_same_rows(read_view("top-products"), [(uid("tea"), 2), (uid("jam"), 1)])
    assert_same_rows(read_view("payment-outcomes"), [("SUCCESS", 1), ("FAILED", 1)])
    assert_same_rows(read_view("confirmed-revenue"), [("total", Decimal(20))])


def test_revenue_view_raises_before_first_run_and_is_zero_without_payments(
    arrive, output, capsys
):
    view_args = ["view", "confirmed-revenue", "--store", output]
    with pytest.raises(LookupError, match="no job has written"):
        main(view_args)
    main(["analytics_views", "--data", arrive(), "--output", output])
    capsys.readouterr()
    main(view_args)
    assert "|   total|0.000000|" in capsys.readouterr().out
