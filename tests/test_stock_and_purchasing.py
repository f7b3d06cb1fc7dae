import pytest

from lumenline.plans import inventory, purchasing

CASES = [
    (inventory, "inv_on_hand_qty", "onhand_quantities", False),
    (inventory, "inv_allocated_qty", "reserved_quantities", False),
    (inventory, "inv_available_qty", "available_quantities", False),
    (inventory, "inv_open_po_qty", "open_po_quantities", False),
    (inventory, "item_availability", "warehouse_availability", False),
    (inventory, "item_detail", "item_default_locators", False),
    (purchasing, "po_status", "po_display_status", False),
    (purchasing, "po_list", "listed_pos", True),
    (purchasing, "po_header_totals", "po_header_totals", False),
    (purchasing, "po_line_detail", "po_line_detail", False),
]


def test_line_detail_keeps_every_line(spark, odd):
    from lumenline.sources.tables import Tables
    lines = Tables(spark, odd).po_lines
    detail = purchasing.po_line_detail(spark, odd)
    assert detail.count() == lines.count()
    assert detail.select("po_line_id").distinct().count() == lines.select("po_line_id").distinct().count()
