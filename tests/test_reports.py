import pytest

from lumenline.plans import reports

CASES = [
    ("ad_spend_report", "ad_spend_listing", False),
    ("allowance_report", "allowance_percentages", False),
    ("customers_without_allowance", "customers_lacking_allowance", False),
    ("format_amounts", "allowance_percent_texts", False),
    ("item_list", "master_items", True),
    ("item_page", "first_item_page", True),
    ("item_type_labels", "item_type_labels", False),
    ("led_expense_report", "led_expense_percentages", False),
    ("items_without_led_expense", "items_lacking_led_expense", False),
    ("comp_shop_report", "competitor_prices", False),
    ("item_credit_report", "customer_item_credits", False),
    ("items_without_credit", "items_lacking_credit", False),
]


def _sorted_by(rows, key):
    keys = [key(r) for r in rows]
    return keys == sorted(keys)


def test_report_orders(spark, odd):
    ad = reports.ad_spend_report(spark, odd).collect()
    # newest first with missing dates on top, then customer name and item number
    keys = [((0, 0) if r.date_from is None else (1, -r.date_from.toordinal()), r.customer_name, r.item_number)
            for r in ad]
    assert keys == sorted(keys)
    assert _sorted_by(reports.allowance_report(spark, odd).collect(), lambda r: r.customer_name)
    assert _sorted_by(reports.led_expense_report(spark, odd).collect(), lambda r: r.item_number)
    assert _sorted_by(reports.comp_shop_report(spark, odd).collect(), lambda r: r.item_number)


def test_item_pages_cover_the_list(spark, sf001):
    listing = [tuple(r) for r in reports.item_list(spark, sf001).collect()]
    pages = []
    count = None
    p = 1
    while True:
        rows = reports.item_page(spark, sf001, p).collect()
        if not rows:
            break
        count = rows[0].page_count
        assert len(rows) <= 20
        pages.extend((r.inventory_item_id, r.item_number) for r in rows)
        p += 1
    assert pages == listing
    assert count == -(-len(listing) // 20)
    assert reports.item_page(spark, sf001, count + 1).count() == 0
