"""Display masks for e-mail addresses and phone numbers.

The masks keep the first and last character of a value and replace every inner
character (punctuation and spaces too) with ``*``; values of at most two characters
stay visible. Lengths count Unicode code points. This is display masking, not
anonymisation: the length and the end characters of the value are still revealed.

Each mask exists twice, as a Column builder for the DataFrame API and as a SQL
function body for ``register_mask_functions``; both are plain Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts shown in place of a missing e-mail address and a missing phone number.
NO_EMAIL = "No Email"
NO_PHONE = "No Value"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_text(c: Column | str) -> Column:
    """First character, one ``*`` per inner character, last character; short values unchanged."""
    s = _col(c)
    n = F.char_length(s)
    return F.when(n <= 2, s).otherwise(
        F.concat(F.substring(s, 1, 1), F.repeat(F.lit("*"), n - 2), F.substring(s, -1, 1))
    )


def mask_email(c: Column | str, missing: str = NO_EMAIL) -> Column:
    """Mask the part before the first ``@`` and keep the domain up to the next ``@``.

    Text from a second ``@`` on is dropped. A value with no ``@``, or nothing after it,
    is masked as a whole. NULL becomes ``missing``.
    """
    s = _col(c)
    at = F.instr(s, "@")
    after = F.substring(s, at + 1, F.char_length(s))
    local = F.substring_index(s, "@", 1)
    domain = F.substring_index(after, "@", 1)
    has_domain = (at > 0) & (F.char_length(s) > at)
    masked = F.when(has_domain, F.concat(mask_text(local), F.lit("@"), domain)).otherwise(
        mask_text(s)
    )
    return F.coalesce(masked, F.lit(missing))


def mask_phone(c: Column | str, missing: str = NO_PHONE) -> Column:
    """Mask a phone number; NULL becomes ``missing`` and empty text stays empty."""
    return F.coalesce(mask_text(c), F.lit(missing))


# SQL body of mask_text over the SQL expression ``arg``.
def _mask_sql(arg: str) -> str:
    return (
        "CASE WHEN char_length({a}) <= 2 THEN {a} "
        "ELSE concat(substring({a}, 1, 1), repeat('*', char_length({a}) - 2), "
        "substring({a}, -1, 1)) END"
    ).format(a=arg)


def email_mask_sql(missing: str = NO_EMAIL) -> str:
    local = "substring_index(e, '@', 1)"
    domain = "substring_index(substring(e, instr(e, '@') + 1), '@', 1)"
    return (
        "coalesce(CASE WHEN instr(e, '@') > 0 AND char_length(e) > instr(e, '@') "
        f"THEN concat({_mask_sql(local)}, '@', {domain}) "
        f"ELSE {_mask_sql('e')} END, '{missing}')"
    )


def phone_mask_sql(missing: str = NO_PHONE) -> str:
    return f"coalesce({_mask_sql('p')}, '{missing}')"


def register_mask_functions(
    spark: SparkSession, email_name: str = "mask_email", phone_name: str = "mask_phone"
) -> None:
    """Make the masks callable by name from SQL in this session.

    They are SQL functions, so the optimizer inlines them like any built-in
    expression; no Python worker is involved.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {email_name}(e STRING) RETURNS STRING "
        f"RETURN {email_mask_sql()}"
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {phone_name}(p STRING) RETURNS STRING "
        f"RETURN {phone_mask_sql()}"
    )
