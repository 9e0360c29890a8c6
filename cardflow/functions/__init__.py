"""Column-level building blocks: formatting, parsing, day keys and money."""

from cardflow.functions.columns import (
    calendar_date,
    cents,
    from_cents,
    is_one_json_value,
    key_date,
    money_avg,
    money_sum,
    parse_instant,
    percent,
    phone_mask,
    phone_with_area_code,
    street_address,
    time_id,
    time_id_day,
    time_id_month,
    time_id_year,
    title_case,
    to_int,
    year_month,
    zip5,
)

__all__ = [
    "calendar_date", "cents", "from_cents", "is_one_json_value", "key_date", "money_avg", "money_sum", "parse_instant",
    "percent", "phone_mask", "phone_with_area_code", "street_address", "time_id",
    "time_id_day", "time_id_month", "time_id_year", "title_case", "to_int", "year_month",
    "zip5",
]
