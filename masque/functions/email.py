"""Email generalization: keep the mail domain only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from masque.schemas import INVALID_EMAIL


def email_domain(email: Column) -> Column:
    """The text after the only ``@``; the invalid-address sentinel otherwise.

    No trimming, case folding or validation: ``u@`` gives ``''`` and
    ``Gmail.example`` stays distinct from ``gmail.example``.  Null, no ``@``
    or two or more ``@`` give ``****@****``.  Counting ``@`` by length
    difference avoids a regex split per row.
    """
    at_signs = F.length(email) - F.length(F.replace(email, F.lit("@"), F.lit("")))
    return (F.when(at_signs == 1, F.substring_index(email, "@", -1))
            .otherwise(F.lit(INVALID_EMAIL)))
