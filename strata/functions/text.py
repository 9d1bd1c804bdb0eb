"""Text expressions for customer and product attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_domain(email: Column | str) -> Column:
    """Text between the first and second ``@``, kept as is.

    ``a@b@c`` gives ``b``, ``a@`` gives ``''``; NULL when the email is NULL or
    has no ``@``.  Domains are deliberately not lower-cased or trimmed.
    """
    return F.get(F.split(_col(email), "@"), 1)


def email_local_part(email: Column | str) -> Column:
    """Text before the first ``@`` (the whole text when there is none)."""
    return F.get(F.split(_col(email), "@"), 0)


def name_token(name: Column | str, index: int) -> Column:
    """The ``index``-th (0-based) piece of a name split at every single space.

    Two adjacent spaces yield an empty piece; a missing piece is NULL.
    """
    return F.get(F.split(_col(name), " "), index)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def normalized_label(c: Column | str, missing: str = "unknown") -> Column:
    """Trimmed, lower-cased label; NULL or empty becomes ``missing``."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v.isNull() | (v == ""), F.lit(missing)).otherwise(v)
