"""Column expressions: padding, null tokens, money, report paths and file names."""

from billweave.functions.columns import (
    STAGED_NAME_PATTERN,
    money_sum,
    money_sum_if,
    month_file,
    nan_to_null,
    null_if_token,
    pad_account_id,
    period_from_path,
    period_from_staged_name,
    staged_name,
    to_money,
)

__all__ = [
    "STAGED_NAME_PATTERN",
    "money_sum",
    "money_sum_if",
    "month_file",
    "nan_to_null",
    "null_if_token",
    "pad_account_id",
    "period_from_path",
    "period_from_staged_name",
    "staged_name",
    "to_money",
]
