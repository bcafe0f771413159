"""Column expressions shared by the jobs: exact money, time parsing, labels."""

from cabstar.functions.labels import payment_type_name, rate_code_name, weekday_name
from cabstar.functions.numeric import (as_money, money_mean, money_percent, money_sum,
                                       percent, round_half_away_ratio, round_value)
from cabstar.functions.timeparse import is_invalid_time_text, parse_trip_time

__all__ = [
    "as_money", "money_mean", "money_percent", "money_sum", "percent",
    "round_half_away_ratio", "round_value", "parse_trip_time", "is_invalid_time_text",
    "payment_type_name", "rate_code_name", "weekday_name",
]
