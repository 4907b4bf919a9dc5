"""Column expressions shared by the operators. All are built-in Spark expressions, so
they stay inside whole-stage code generation and never start a Python worker."""

from loomwork.functions.masking import mask_email, mask_phone, mask_text, register_mask_functions
from loomwork.functions.parsing import (
    AMOUNT_TYPE,
    amount_value,
    round_money,
    rounded_quotient,
    strict_date,
    strip_space,
    utc_date,
)

__all__ = [
    "AMOUNT_TYPE",
    "amount_value",
    "mask_email",
    "mask_phone",
    "mask_text",
    "round_money",
    "rounded_quotient",
    "register_mask_functions",
    "strict_date",
    "strip_space",
    "utc_date",
]
