"""Type loosely delivered feed records by declarative field specs.

One ``select`` of native expressions per feed: each field takes the first of its
names whose value is neither NULL nor '', is parsed by its kind, and adds one to
``error_count`` when it is required and absent or present and unparseable.
Price and index feeds also get ``batch_ok``: no row of the same response has an
error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.parse import PARSERS, field_error, finite, first_present, parse_number_text, strip_ws
from eodlake.sources.feeds import unwrap_feed, unwrap_status_feed


@dataclass(frozen=True)
class Field:
    name: str
    kind: str
    keys: tuple[str, ...] = ()
    required: bool = False
    default: object = None

    @property
    def names(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


_CAST = {"string": "string", "double": "double", "long": "long", "bool": "boolean",
         "date": "date", "time": "string"}

PRICE_FIELDS = (
    Field("trade_date", "date", required=True),
    Field("symbol", "string", required=True),
    Field("market_code", "string", required=True),
    Field("asset_type", "string", default="COMMON"),
    Field("open", "double", required=True),
    Field("high", "double", required=True),
    Field("low", "double", required=True),
    Field("close", "double", required=True),
    Field("volume", "long", required=True),
    Field("turnover", "double"),
    Field("market_cap", "double"),
    Field("shares_outstanding", "long"),
)

INDEX_FIELDS = (
    Field("trade_date", "date", required=True),
    Field("index_code", "string", required=True),
    Field("index_name", "string", required=True),
    Field("index_family", "string", required=True),
    Field("open", "double", required=True),
    Field("high", "double", required=True),
    Field("low", "double", required=True),
    Field("close", "double", required=True),
    Field("volume", "long"),
    Field("turnover", "double"),
)

INSTRUMENT_FIELDS = (
    Field("symbol", "string", ("symbol", "ticker", "isu_cd", "short_code"), True),
    Field("name_kr", "string", ("name_kr", "name", "kor_name", "itms_nm"), True),
    Field("market_code", "string", ("market_code", "market", "mrkt"), True),
    Field("asset_type", "string", ("asset_type", "asset", "instrument_type"), True),
    Field("listing_status", "string", ("listing_status", "status"), True),
    Field("is_tradable", "bool", ("is_tradable", "tradable", "trade_flag"), True),
    Field("listing_date", "date", ("listing_date", "list_date")),
    Field("delisting_date", "date", ("delisting_date", "delist_date")),
    Field("is_etf", "bool", ("is_etf", "etf_flag"), default=False),
    Field("underlying_index", "string"),
    Field("etf_category", "string", ("etf_category", "category")),
    Field("leverage_type", "string"),
    Field("management_company", "string", ("management_company", "manager")),
    Field("expense_ratio", "double"),
)

CALENDAR_FIELDS = (
    Field("trade_date", "date", ("trade_date", "date", "trd_dd"), True),
    Field("is_open", "bool", ("is_open", "open_flag"), True),
    Field("market_scope", "string", ("market_scope", "market"), default="KRX"),
    Field("open_time", "time", ("open_time", "market_open")),
    Field("close_time", "time", ("close_time", "market_close")),
    Field("is_half_day", "bool", ("is_half_day", "half_day"), default=False),
    Field("prev_trade_date", "date", ("prev_trade_date", "prev_open_date")),
    Field("next_trade_date", "date", ("next_trade_date", "next_open_date")),
)

ACTION_FIELDS = (
    Field("symbol", "string", ("symbol", "ticker", "stock_code", "stck_cd"), True),
    Field("event_type", "string", ("event_type", "action_type", "report_nm", "report_name"), True),
    Field("announce_date", "date", ("announce_date", "disclosure_date", "rcept_dt")),
    Field("ex_date", "date", ("ex_date", "ex_dividend_date", "bas_dt")),
    Field("effective_date", "date", ("effective_date", "payment_date", "stlm_dt")),
    Field("ratio_value", "double", ("ratio_value", "ratio", "stock_ratio", "split_ratio")),
    Field("cash_value", "double", ("cash_value", "amount", "cash_amt", "div_amt")),
)


def typed_frame(df: DataFrame, fields, lookup, keep: list) -> DataFrame:
    """``keep`` columns plus each field typed, and the row's ``error_count``.

    Staged projections: raw text first, then trimmed text, then typed values,
    then errors. Each stage references the previous one by name, so every regex
    runs once per value instead of once per use.
    """
    raw = df.select(*keep, *[first_present([lookup(n) for n in f.names]).alias(f"_raw_{f.name}") for f in fields])
    keep_cols = [F.col(c) for c in keep]
    trimmed = raw.select(*keep_cols, *[F.col(f"_raw_{f.name}") for f in fields],
                         *[strip_ws(F.col(f"_raw_{f.name}")).alias(f"_s_{f.name}") for f in fields
                           if f.kind != "string"])
    typed_cols = []
    for f in fields:
        if f.kind == "string":
            typed_cols.append(F.col(f"_raw_{f.name}").alias(f"_t_{f.name}"))
        elif f.kind == "double":
            typed_cols.append(parse_number_text(F.col(f"_s_{f.name}")).alias(f"_t_{f.name}"))
        else:
            typed_cols.append(PARSERS[f.kind](F.col(f"_s_{f.name}"), stripped=True).alias(f"_t_{f.name}"))
    typed = trimmed.select(*keep_cols, *[F.col(f"_raw_{f.name}") for f in fields], *typed_cols)
    typed = typed.select(*keep_cols, *[F.col(f"_raw_{f.name}") for f in fields],
                         *[finite(F.col(f"_t_{f.name}")).alias(f"_t_{f.name}") if f.kind == "double"
                           else F.col(f"_t_{f.name}") for f in fields])
    out_cols, errors = [], []
    for f in fields:
        raw_c, typed_c = F.col(f"_raw_{f.name}"), F.col(f"_t_{f.name}")
        errors.append(field_error(raw_c, typed_c, f.required))
        value = F.when(raw_c.isNull(), F.lit(f.default)).otherwise(typed_c) if f.default is not None else typed_c
        out_cols.append(value.cast(_CAST[f.kind]).alias(f.name))
    total = errors[0]
    for e in errors[1:]:
        total = total + e
    return typed.select(*keep_cols, *out_cols, total.cast("int").alias("error_count"))


def _from_columns(df: DataFrame):
    return lambda name: F.col(name)


def _from_record(name: str) -> Column:
    return F.try_element_at(F.col("record"), F.lit(name))


def with_batch_ok(df: DataFrame) -> DataFrame:
    """Add ``batch_ok``: true when no row of the same response has an error.

    A window over the response keeps the parse to a single pass (a join with the
    failed-response set would parse every row twice). A window partition is one
    delivered batch, whose size the vendor's page size bounds.
    """
    worst = F.max("error_count").over(Window.partitionBy("response_id"))
    return df.withColumn("batch_ok", worst == 0)


def failed_batches(typed: DataFrame) -> DataFrame:
    """The responses in which a row has an error."""
    return typed.where("error_count > 0").select("response_id").distinct()


def mark_failed_batches(typed: DataFrame, failed: DataFrame) -> DataFrame:
    """Add ``batch_ok`` to rows that are stored typed, without moving them: the failed responses are few."""
    failed = F.broadcast(failed.select(F.col("response_id").alias("_failed"), F.lit(False).alias("_ok")))
    joined = typed.join(failed, F.col("response_id").eqNullSafe(F.col("_failed")), "left")
    return joined.select(*typed.columns, F.coalesce("_ok", F.lit(True)).alias("batch_ok"))


def typed_price_rows(price_feed: DataFrame, extra: list = ()) -> DataFrame:
    """One typed bar per delivered price row, with the feed's columns named in ``extra``; repeated rows stay."""
    return typed_frame(price_feed, PRICE_FIELDS, _from_columns(price_feed), ["response_id", "seq", "requested_date", *extra])


def normalize_price_feed(price_feed: DataFrame, extra: list = ()) -> DataFrame:
    """The typed price rows, and whether their whole batch is free of errors."""
    return with_batch_ok(typed_price_rows(price_feed, extra))


def normalize_index_feed(index_feed: DataFrame) -> DataFrame:
    """One typed index bar per delivered row; text kept exactly as delivered."""
    typed = typed_frame(index_feed, INDEX_FIELDS, _from_columns(index_feed), ["response_id", "requested_date"])
    return with_batch_ok(typed).select(
        "response_id", "requested_date", *[f.name for f in INDEX_FIELDS], "error_count", "batch_ok")


def _normalize_records(records: DataFrame, fields, extra: list = ()) -> DataFrame:
    keep = ["response_id", "position", "requested_date", *extra]
    return typed_frame(records, fields, _from_record, keep)


def normalize_instrument_records(records: DataFrame) -> DataFrame:
    return _normalize_records(records, INSTRUMENT_FIELDS)


def normalize_instrument_feed(instrument_feed: DataFrame) -> DataFrame:
    """Typed listings from the ok records of the instrument feed."""
    return normalize_instrument_records(unwrap_feed(instrument_feed).where("ok"))


def normalize_calendar_feed(calendar_feed: DataFrame) -> DataFrame:
    """One typed calendar row per delivered record; a month fetched twice gives two rows a day."""
    out = _normalize_records(unwrap_feed(calendar_feed).where("ok"), CALENDAR_FIELDS)
    return out.select("response_id", "position", *[f.name for f in CALENDAR_FIELDS], "error_count",
                      "requested_date")


def normalize_action_records(records: DataFrame) -> DataFrame:
    out = _normalize_records(records.withColumnRenamed("payload", "raw_payload"), ACTION_FIELDS, ["raw_payload"])
    return out.select("response_id", "position", "requested_date", *[f.name for f in ACTION_FIELDS], "raw_payload",
                      "error_count")


def normalize_action_feed(action_feed: DataFrame, **status_options) -> DataFrame:
    """Typed disclosures of successful responses, with the record as sorted JSON payload."""
    records = unwrap_status_feed(action_feed, **status_options).where("ok")
    return normalize_action_records(records)
