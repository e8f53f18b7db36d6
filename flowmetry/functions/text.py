"""Text and code functions: alert severity ranks and code remapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert levels and their ranks; an unknown level ranks as INFO.
SEVERITY_RANKS = {"INFO": 0, "WARNING": 1, "ERROR": 2, "CRITICAL": 3}


def severity_level(level: Column) -> Column:
    """Upper-cased, trimmed level; unknown or null text becomes INFO."""
    norm = F.upper(F.trim(level))
    return F.when(norm.isin(list(SEVERITY_RANKS)), norm).otherwise(F.lit("INFO"))


def severity_rank(level: Column) -> Column:
    """INFO 0, WARNING 1, ERROR 2, CRITICAL 3, case-blind; unknown is 0."""
    ranks = F.create_map(*[x for k, v in SEVERITY_RANKS.items() for x in (F.lit(k), F.lit(v))])
    return ranks[severity_level(level)]
