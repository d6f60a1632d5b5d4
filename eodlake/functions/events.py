"""Corporate-action event-type rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eodlake.functions.parse import strip_ws

# Canonical event types and the upper-cased spellings that map to them.
EVENT_TYPE_ALIASES = {
    "SPLIT": ["SPLIT", "STOCK_SPLIT", "액면분할"],
    "REVERSE_SPLIT": ["REVERSE_SPLIT", "STOCK_CONSOLIDATION", "액면병합"],
    "BONUS_ISSUE": ["BONUS_ISSUE", "무상증자"],
    "RIGHTS_ISSUE": ["RIGHTS_ISSUE", "유상증자"],
    "DIVIDEND_CASH": ["CASH_DIVIDEND", "DIVIDEND", "현금배당"],
    "DIVIDEND_STOCK": ["STOCK_DIVIDEND", "주식배당"],
}

# Canonical types whose ratio changes prices.
PRICE_AFFECTING_TYPES = ["SPLIT", "REVERSE_SPLIT", "BONUS_ISSUE", "RIGHTS_ISSUE"]

UNKNOWN_TYPE = "UNKNOWN"


def canonical_event_type(raw: Column) -> Column:
    """Trim, upper-case and look up the alias table.

    On a miss each run of characters outside ``A-Za-z0-9_`` becomes ``_`` and
    outer ``_`` are stripped; empty text becomes ``UNKNOWN``. The rule is not
    idempotent ('stock split' gives STOCK_SPLIT, which maps to SPLIT), which is
    why :func:`factor_event_type` applies it twice.
    """
    text = F.upper(strip_ws(raw))
    looked_up = None
    for canonical, spellings in EVENT_TYPE_ALIASES.items():
        looked_up = (F.when(text.isin(spellings), F.lit(canonical)) if looked_up is None
                     else looked_up.when(text.isin(spellings), F.lit(canonical)))
    slug = F.regexp_replace(F.regexp_replace(text, "[^A-Za-z0-9_]+", "_"), "^_+|_+$", "")
    fallback = F.when(slug == F.lit(""), F.lit(UNKNOWN_TYPE)).otherwise(slug)
    return (F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(text == F.lit(""), F.lit(UNKNOWN_TYPE))
            .otherwise(looked_up.otherwise(fallback)))


def factor_event_type(raw: Column) -> Column:
    """The type the factor rules see: the canonical rule applied to the canonical type."""
    return canonical_event_type(canonical_event_type(raw))


def affects_price(raw: Column) -> Column:
    return factor_event_type(raw).isin(PRICE_AFFECTING_TYPES)
