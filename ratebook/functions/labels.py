"""Display labels of the reporting model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def refresh_label(ts: Column | str) -> Column:
    """'Atualizado em dd/MM/yyyy às HH:mm' for the latest load time."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.lit("Atualizado em "), F.date_format(ts, "dd/MM/yyyy 'às' HH:mm"))
