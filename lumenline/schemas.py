"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred, so that business
keys stay text (leading zeros kept) and periods are never read as numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

MONEY = DecimalType(18, 4)
RATE = DecimalType(9, 6)
QTY_SUM = DecimalType(28, 4)
PCT = DecimalType(12, 4)


def _struct(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' with the library's type words."""
    words = {
        "string": StringType(), "long": LongType(), "double": DoubleType(), "date": DateType(),
        "ts": TimestampNTZType(), "dec": MONEY, "rate": RATE,
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, words[kind], True))
    return StructType(fields)


POS_FEED_US = _struct(
    "short_week string, payment_vendor_nbr long, merch_vendor_nbr long, merch_vendor2 string, "
    "week string, week1 string, time_calculations string, category_2 string, sku_nbr string, "
    "upc_cd string, d_store_nbr string, model_number string, store_weeks double, "
    "str_oh_units_wkly double, sales_units_before_returns double, m_ty_return_units_sum double, "
    "sales__before_returns double, m_ty_returns_sum double")

POS_FEED_CA = _struct(
    "h_sw_short_week string, h_v_payment_vendor_nbr long, h_v_merch_vendor_nbr long, h_v_vendor string, "
    "h_w_week string, h_tt_time_calculations string, d_mph_merch_dept string, d_v_article_nbr string, "
    "d_mph_upc string, d_mlh_store_nbr string, d_mph_model_number string, m_store_weeks double, "
    "m_str_oh_units_wkly double, m_sales_units_before_returns double, m_return_units double, "
    "m_sales_amount_before_returns double, m_return_amount double")

POS_FACTS = _struct(
    "processtime date, forecastperiod string, payment_vendor_nbr long, merch_vendor_nbr long, "
    "merch_vendor string, week string, category string, sku string, upc string, storenumber string, "
    "model_number string, store_weeks dec, str_oh_units_wkly dec, sales_units_before_returns dec, "
    "return_units dec, sales_amount dec, sales_amount_before_returns dec, return_amount dec")

FISCAL_WEEKS = _struct(
    "forecastperiod string, forecastweeklong string, reportstartingdate date, reportendingdate date")

ITEM_MASTER = _struct(
    "inventory_item_id long, organization_id long, item_number string, description string, "
    "inventory_item_status_code string, item_type string, primary_uom_code string, unit_weight dec, "
    "unit_volume dec, unit_length dec, unit_width dec, unit_height dec, box_label string, mp_uom string, "
    "allow_item_desc_update_flag string, creation_date ts")

CUST_ACCOUNTS = _struct(
    "customer_id long, customer_number string, customer_name string, account_status string, creation_date ts")

CUST_ALLOWANCE = _struct(
    "customer_id long, allowance rate, commission rate, created_by long, creation_date ts, "
    "last_updated_by long, last_update_date ts")

WEEKLY_AD = _struct(
    "inventory_item_id long, cust_account_id long, weekly_ad_amount dec, date_from date, date_to date, "
    "created_by long, creation_date ts, last_updated_by long, last_update_date ts")

PO_HEADERS = _struct(
    "po_header_id long, po_number string, creation_date ts, type_lookup_code string, attribute2 string, "
    "authorization_status string, vendor_id long, vendor_name string, vendor_site_id long, "
    "vendor_site_code string, agent_id long, ship_to_location_id long, bill_to_location_id long, "
    "currency_code string, closed_code string, cancel_flag string, user_hold_flag string, org_id long")

PO_LINES = _struct(
    "po_line_id long, po_header_id long, line_num long, line_type_id long, item_id long, "
    "item_description string, category_id long, unit_meas_lookup_code string, unit_price dec, "
    "quantity dec, quantity_received dec, cancel_flag string, closed_code string, "
    "price_type_lookup_code string, org_id long")

STOCK_BALANCES = _struct(
    "balance_id long, inventory_item_id long, organization_id long, sub_inventory_code string, "
    "locator string, balance_type string, quantity dec, last_update_date ts")

UPLOAD_LINES = _struct("file_name string, line_no long, layout string, line string")

# Tables written by the loads.
ITEM_LED_EXPENSE = _struct(
    "inventory_item_id long, led_expense rate, created_by long, creation_date ts, "
    "last_updated_by long, last_update_date ts")

ITEM_COMP_SHOP = _struct(
    "inventory_item_id long, our_retail dec, brand string, price dec, created_by long, creation_date ts, "
    "last_updated_by long, last_update_date ts")

CUSTOMER_ITEM_CREDIT = _struct(
    "customer_id long, inventory_item_id long, cm dec, created_by long, creation_date ts, "
    "last_updated_by long, last_update_date ts")

TABLES = {
    "pos_feed_us": POS_FEED_US,
    "pos_feed_ca": POS_FEED_CA,
    "pos_facts": POS_FACTS,
    "fiscal_weeks": FISCAL_WEEKS,
    "item_master": ITEM_MASTER,
    "cust_accounts": CUST_ACCOUNTS,
    "cust_allowance": CUST_ALLOWANCE,
    "weekly_ad": WEEKLY_AD,
    "po_headers": PO_HEADERS,
    "po_lines": PO_LINES,
    "stock_balances": STOCK_BALANCES,
    "upload_lines": UPLOAD_LINES,
}
