import pytest
from lumenline.plans import uploads as up
from lumenline.sources.tables import Tables

CASES = [
    (up.upload_admit, up, "uploaded_files"),
    (up.upload_parse_literal, up, "literal_fields"),
    (up.upload_parse_na, up, "na_fields"),
    (up.resolve_item_ids, up, "item_number_ids"),
    (up.resolve_customer_ids, up, "customer_number_ids"),
    (up.parse_percent_values, up, "rate_values"),
    (up.load_ad_spend, up, "ad_spend_checks"),
    (up.load_allowances, up, "allowance_checks"),
    (up.load_led_expense, up, "led_expense_checks"),
    (up.load_comp_shop, up, "comp_shop_checks"),
    (up.load_item_credits, up, "item_credit_checks"),
    (up.stage_po_prices, up, "po_price_stage"),
    (up.apply_po_prices, up, "po_price_updates"),
    (up.apply_item_descriptions, up, "item_description_updates"),
    (up.apply_item_dimensions, up, "item_dimension_updates"),
    (up.ad_spend_conflicts, up, "ad_spend_conflicts"),
    (up.upload_outcomes, up, "upload_file_outcomes"),
]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_rejects_add_up_the_loads_reasons(spark, request, which):
    """Counted again in Python from what each load reports."""
    base = request.getfixturevalue(which)
    loads = {"ad_spend": up.load_ad_spend, "allowance": up.load_allowances, "led_expense": up.load_led_expense,
             "comp_shop": up.load_comp_shop, "item_credit": up.load_item_credits, "po_price": up.stage_po_prices,
             "item_description": up.apply_item_descriptions,
             "item_dimension": lambda spark, base: up.check_item_dimensions(Tables(spark, base).upload_lines, Tables(spark, base).item_master)}
    found = [(layout, r.file_name, r.reason, r.line_no) for layout, job in loads.items() for r in job(spark, base).collect() if r.reason]
    found += [("po_price", r.file_name, r.error_message, r.line_no) for r in up.apply_po_prices(spark, base).collect() if r.error_message]
    want = {}
    for *key, line in found:
        n, first = want.get(tuple(key), (0, line))
        want[tuple(key)] = (n + 1, min(first, line))
    got = up.upload_rejects_by_reason(spark, base).collect()
    assert {(r.layout, r.file_name, r.reason): (r.rejected_rows, r.first_line_no) for r in got} == want and len(got) == len(want) > 0
