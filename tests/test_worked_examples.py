"""Small test cases with expected rows computed by hand, independently of the SQL definitions."""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.rows import DAY, HOUR, change, header, line, ms, payment, time_text, view
from tillhouse.audits.changes import cdc_continuity_check
from tillhouse.audits.orders import order_join_misses, order_reconciliation
from tillhouse.batch.dimensions import dim_sku_history
from tillhouse.batch.stats import product_stats_rebuild
from tillhouse.plans.product_stats import MEASURES
from tillhouse.reports.buyers import cart_conversion
from tillhouse.reports.keywords import search_box_keywords
from tillhouse.reports.order_lines import order_source_attribution
from tillhouse.reports.visits import visit_facts, visit_funnel
from tillhouse.streaming.replays import product_stats_stream

TODAY = date(2024, 2, 20)


def event(event_id, table, offset, **columns):
    return dict(
        id=event_id,
        source_table=table,
        sku_id=1,
        create_time=time_text(offset),
        **columns
    )


def visit(first_seq, offset, pages, **columns):
    """Build page views one second apart, with the first as the entry view."""
    steps = enumerate(zip(pages, [None, *pages]))
    return [
        view(first_seq + n, offset + n, **columns)
        | {"page": {"page_id": page, "last_page_id": prev_page}}
        for n, (page, prev_page) in steps
    ]


@pytest.mark.usefixtures("few_state_stores")
@pytest.mark.parametrize("query", [product_stats_stream, product_stats_rebuild])
def test_product_measures(spark, inbox, query):
    impressions = [
        {"item": "1", "item_type": kind} for kind in ("sku_id", "sku_id", "activity_id")
    ]
    inbox.add(
        page_log=[
            view(1, 1.5, sku=1, displays=impressions),
            view(2, 2, sku=1, mid=None),
        ],
        order_info=[header(1, 9), header(2, 5)],
        order_detail=[
            line(1, 1, 14, sku_num=3),
            line(2, 1, 9, price="2.50"),
            line(3, 2, 11),
        ],
        payment_info=[payment(1, 1, 10), payment(2, 1, 19), payment(3, 1, 910)],
        sku_events=[
            event(1, "favor_info", 2),
            *[event(1, "cart_info", 3)] * 2,
            event(1, "comment_info", 4, appraise="1201"),
            event(2, "comment_info", 4, appraise="1202"),
            event(1, "order_refund_info", 12, order_id=1, refund_amount=Decimal(4)),
            event(2, "order_refund_info", 13, order_id=1),
            event(3, "order_refund_info", 13, refund_amount=Decimal(1)),
        ],
    )
    assert collect_sorted_rows(query(spark, inbox.path), "stt", *MEASURES, "ts") == [
        (time_text(0), 2, 1, 1, 2, 4, Decimal("12.50"), 1, 0, 0, 0, 0, 2, 1, ms(1.5)),
        (time_text(10), 0, 0, 0, 0, 0, 0, 0, 25, 1, 1, 5, 0, 0, ms(10)),
    ]


def test_funnel_requires_ordered_stages_within_one_visit(spark, inbox):
    inbox.add(
        page_log=visit(
            0, 0, ["cart", "good_detail", "trade", "home", "cart", "payment"]
        )
        + visit(10, 10, ["trade", "payment"])
        + visit(
            20,
            12 * HOUR - 1,
            ["good_detail", "cart", "cart", "trade", "payment"],
            ch="web",
        )
    )
    expected = [(TODAY, None, 2, 1, 1, 0, 0), (TODAY, "web", 1, 1, 1, 1, 1)]
    assert collect_sorted_rows(visit_funnel(spark, inbox.path)) == expected


def test_visit_starts_at_first_or_entry_view_not_after_inactivity(spark, inbox):
    inbox.add(
        page_log=[
            view(9, 0, came_from="ad", uid=1),
            view(2, DAY, came_from="home", uid=2, ch="web"),
            view(3, DAY, came_from="home", sku=1),
            view(4, DAY, came_from="", ch="app"),
        ]
    )
    assert collect_sorted_rows(visit_facts(spark, inbox.path)) == [
        (4, "m", None, "app", ms(DAY), ms(DAY), "home", "home", 1, 100),
        (9, "m", 2, None, ms(0), ms(DAY), "home", "good_detail", 3, 300),
    ]


def test_cart_conversion_matches_users_first_order_within_one_day(spark, inbox):
    carts = [
        event(n, "cart_info", offset, user_id=1)
        for n, offset in enumerate([-1, 0, DAY, DAY + 1])
    ]
    inbox.add(
        sku_events=[*carts, carts[1], event(9, "cart_info", 0)],
        order_info=[
            header(8, DAY, user_id=1),
            header(7, DAY, user_id=1),
            header(6, 5, user_id=2),
        ],
        order_detail=[line(n, n, 9 * DAY) for n in (6, 7, 8)],
    )
    actual = collect_sorted_rows(
        cart_conversion(spark, inbox.path), "cart_id", "order_id", "wait_seconds"
    )
    assert actual == [(0, None, None), (1, 7, DAY), (2, 7, 0), (3, None, None)]


def test_order_line_is_attributed_to_buyers_last_click_within_one_day(spark, inbox):
    clicks = [
        (1, 0, 1),
        (1, 0, 1),
        (1, 0.001, 1),
        (2, -DAY, 1),
        (3, -DAY - 0.001, 1),
        (3, -5, 2),
    ]
    inbox.add(
        page_log=[
            view(n, offset, sku=sku, uid=uid)
            for n, (sku, offset, uid) in enumerate(clicks)
        ],
        order_info=[header(1, 0, user_id=1)] * 2,
        order_detail=[
            *(line(sku, 1, HOUR, sku) for sku in (1, 1, 2, 3)),
            line(4, 9, 0),
        ],
    )
    actual = collect_sorted_rows(
        order_source_attribution(spark, inbox.path), "detail_id", "click_seq", "lag_ms"
    )
    assert actual == [(1, 1, 0), (2, 3, 1000 * DAY), (3, None, None)]


def test_reconciliation_returns_first_matching_verdict(spark, inbox):
    def make_payment(payment_id, order_id, amount, callback_time="yes"):
        return payment(
            payment_id,
            order_id,
            0,
            total_amount=Decimal(amount),
            callback_time=callback_time,
        )

    totals = enumerate([None, *map(Decimal, (12, 13, 12, 12, 12, 12))])
    inbox.add(
        order_info=[
            header(n, 0, total_amount=t, feight_fee=Decimal(2)) for n, t in totals
        ],
        order_detail=[line(n, n, DAY) for n in (2, 3, 4, 5, 6, 6)],
        payment_info=[
            make_payment(1, 3, 12, None),
            make_payment(2, 4, 6),
            make_payment(3, 4, 6),
            make_payment(4, 5, 11),
        ]
        + [make_payment(5, 6, 12)] * 2,
    )
    result_df = order_reconciliation(spark, inbox.path)
    assert collect_sorted_rows(
        result_df, "order_id", "line_gap", "payment_gap", "verdict"
    ) == [
        (0, None, None, "no_total"),
        (1, 10, -12, "no_lines"),
        (2, 1, -13, "lines_differ"),
        (3, 0, -12, "unpaid"),
        (4, 0, 0, "paid_twice"),
        (5, 0, -1, "payment_differs"),
        (6, 0, 0, "ok"),
    ]


def test_join_misses_report_reason_for_each_unmatched_record(spark, inbox):
    inbox.add(
        order_info=[
            header(1, 0),
            header(2, 0),
            header(3, 0),
            {"id": 4, "create_time": "soon"},
        ],
        order_detail=[line(1, 1, -5), line(3, 4, 0), line(4, None, 0), {"id": 5}]
        + [line(2, 2, 6)] * 2,
        payment_info=[
            payment(1, 1, 900),
            payment(2, 1, -1),
            payment(3, 2, 9),
            payment(4, 9, 0),
        ],
    )
    assert collect_sorted_rows(
        order_join_misses(spark, inbox.path), "source_table", "id", "reason"
    ) == [
        ("order_detail", 2, "outside_bound"),
        ("order_detail", 3, "outside_bound"),
        ("order_detail", 4, "no_order"),
        ("order_detail", 5, "bad_time"),
        ("order_info", 2, "outside_bound"),
        ("order_info", 3, "no_line"),
        ("order_info", 4, "bad_time"),
        ("payment_info", 2, "outside_bound"),
        ("payment_info", 3, "order_lost"),
        ("payment_info", 4, "no_order"),
    ]


def test_cdc_continuity_check_classifies_each_violation(spark, inbox):
    a, b = {"id": "1", "x": None}, {"id": "1"}
    steps = [
        ("c", a, None),
        ("c", dict(reversed(a.items())), {}),
        ("c", b, None),
        ("u", a, b),
    ]
    steps += [("u", a, b, 60), ("d", None, a), ("u", b, a), ("r", a, None)]
    inbox.add(db_changes=[change(seq, "t", *step) for seq, step in enumerate(steps)])
    assert collect_sorted_rows(
        cdc_continuity_check(spark, inbox.path), "seq", "prev_seq", "problem"
    ) == [
        (1, 0, "repeat"),
        (2, 1, "insert_over_live"),
        (4, 3, "before_differs"),
        (6, 5, "change_after_delete"),
    ]


def test_sku_history_has_one_row_per_validity_interval(spark, inbox):
    steps = [
        ("u", "1", 0),
        ("u", "9", 10),
        ("u", "2", 10),
        ("c", "n/a", 40),
        ("d", "2", 30),
    ]
    rows = enumerate(
        ({"id": "1", "price": price}, op, offset) for op, price, offset in steps
    )
    inbox.add(
        dim_sku_info=[{"id": 1, "price": Decimal(1)}],
        db_changes=[
            change(n, "sku_info", op, row, row, offset) for n, (row, op, offset) in rows
        ],
    )
    actual = collect_sorted_rows(
        dim_sku_history(spark, inbox.path), "valid_from", "valid_to", "price"
    )
    assert actual == [(None, ms(10), 1), (ms(10), ms(30), 2), (ms(40), None, None)]


def test_search_text_is_tokenized_using_dictionary_table(spark, inbox):
    texts = ["绿茶粉茶杯 Tea", "好喝绿茶TEA", "", None]
    inbox.add(
        search_words=[
            {"word": word} for word in ("绿茶", "绿茶粉 ", "茶杯", "茶杯", "", None)
        ],
        search_log=[
            dict(seq=n, mid="m", search_text=t, ts=ms(0)) for n, t in enumerate(texts)
        ]
        + [dict(seq=9, mid="m", search_text="茶杯", ts=-1)],
    )
    counts = dict(
        collect_sorted_rows(search_box_keywords(spark, inbox.path), "keyword", "ct")
    )
    assert counts == {"绿茶粉": 1, "茶杯": 1, "tea": 2, "好喝": 1, "绿茶": 1}
