"""Request status vocabulary and its normalisation.

Statuses are typed by hand upstream, so they arrive in several spellings
("finalizada", " Finalizada  ").  They are normalised once, at the source, by
trimming spaces at both ends and upper-casing; nothing else changes, so a
no-break space inside a status stays and that status counts as unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses of a request whose cylinders were handed out (or are being handed out).
FULFILLED_STATUSES = ["FINALIZADA", "EN ENTREGA"]

# Statuses of a request still waiting to be served.
PENDING_STATUSES = ["PENDIENTE", "EN PROCESO", "POR PAGAR", "VALIDANDO"]

FULFILLED = "fulfilled"
PENDING = "pending"
OTHER = "other"


def normalize_status(col: Column | str) -> Column:
    """Trim ASCII spaces at both ends and upper-case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def status_class(normalized: Column | str) -> Column:
    """'fulfilled', 'pending' or 'other' for a normalised status."""
    c = F.col(normalized) if isinstance(normalized, str) else normalized
    return (
        F.when(c.isin(FULFILLED_STATUSES), F.lit(FULFILLED))
        .when(c.isin(PENDING_STATUSES), F.lit(PENDING))
        .otherwise(F.lit(OTHER))
    )
