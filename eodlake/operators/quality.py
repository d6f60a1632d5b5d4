"""Data-quality checks on stored bars, grouped by date.

Each check is one grouped aggregate over the bars (combined map-side), joined
to a frame of check dates, so a date without data still gets its row where the
check says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]


def _on_dates(per_date: DataFrame, dates: DataFrame) -> DataFrame:
    return dates.select("trade_date").join(per_date, "trade_date", "left")


def check_duplicate_bar_keys(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """Surplus bars per date: bars minus distinct (trade_date, instrument_id); FAIL above 0."""
    per_key = bars.groupBy("trade_date", "instrument_id").agg(F.count(F.lit(1)).alias("_n"))
    per_date = per_key.groupBy("trade_date").agg(F.sum(F.col("_n") - 1).cast("long").alias("observed"))
    out = dates.select("trade_date").join(per_date, "trade_date")
    return out.select("trade_date", F.lit("no_duplicate_keys").alias("check_name"), "observed",
                      F.when(F.col("observed") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("result"))


def negative_cells(columns=PRICE_COLUMNS) -> Column:
    total = None
    for c in columns:
        term = F.count_if(F.col(c) < 0)
        total = term if total is None else total + term
    return total


def check_negative_values(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """Negative price and volume cells per date; NULLs ignored; FAIL above 0."""
    per_date = bars.groupBy("trade_date").agg(negative_cells().cast("long").alias("observed"))
    out = dates.select("trade_date").join(per_date, "trade_date")
    return out.select("trade_date", F.lit("non_negative_columns").alias("check_name"), "observed",
                      F.when(F.col("observed") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("result"))


def ohlc_violation() -> Column:
    high_bad = F.col("high") < F.greatest("open", "close", "low")
    low_bad = F.col("low") > F.least("open", "close", "high")
    return F.coalesce(high_bad, F.lit(False)) | F.coalesce(low_bad, F.lit(False))


def check_ohlc_relationship(bars: DataFrame, dates: DataFrame) -> DataFrame:
    """Bars whose high or low contradict open and close; WARN on a date without bars."""
    per_date = bars.groupBy("trade_date").agg(F.count_if(ohlc_violation()).alias("_bad"),
                                              F.count(F.lit(1)).alias("_rows"))
    out = _on_dates(per_date, dates)
    observed = F.coalesce(F.col("_bad"), F.lit(0)).cast("long")
    result = (F.when(observed > 0, F.lit(FAIL))
              .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit(WARN))
              .otherwise(F.lit(PASS)))
    return out.select("trade_date", F.lit("ohlc_relationship").alias("check_name"), observed.alias("observed"),
                      result.alias("result"))


def row_counts(rows: DataFrame, dates: DataFrame) -> DataFrame:
    per_date = rows.groupBy("trade_date").agg(F.count(F.lit(1)).alias("_n"))
    return _on_dates(per_date, dates).select("trade_date",
                                             F.coalesce("_n", F.lit(0)).cast("long").alias("observed"))


def check_row_counts(bars: DataFrame, index_rows: DataFrame, dates: DataFrame, minimum: int = 1) -> DataFrame:
    """Price and index row counts per date, dates without data included; WARN below the minimum."""
    price = row_counts(bars, dates).withColumn("subject", F.lit("price"))
    index = row_counts(index_rows, dates).withColumn("subject", F.lit("index"))
    both = price.unionByName(index)
    return both.select("trade_date", "subject", F.lit("minimum_row_count").alias("check_name"), "observed",
                       F.when(F.col("observed") < minimum, F.lit(WARN)).otherwise(F.lit(PASS)).alias("result"))


def check_price_coverage(bars: DataFrame, instruments: DataFrame, dates: DataFrame,
                         min_ratio: float = 0.90) -> DataFrame:
    """Stored bar rows per date against the number of active tradable instruments."""
    expected = instruments.agg(F.count(F.lit(1)).cast("long").alias("expected"))
    out = row_counts(bars, dates).crossJoin(expected)
    ratio = F.try_divide(F.col("observed").cast("double"), F.nullif(F.col("expected"), F.lit(0)).cast("double"))
    result = F.when((F.col("expected") <= 0) | (ratio < min_ratio), F.lit(WARN)).otherwise(F.lit(PASS))
    return out.select("trade_date", F.lit("expected_coverage").alias("check_name"), "observed", "expected",
                      ratio.alias("ratio"), result.alias("result"))


CHECK_ORDER = {("price", "minimum_row_count"): 1, ("price", "no_duplicate_keys"): 2,
               ("price", "non_negative_columns"): 3, ("price", "ohlc_relationship"): 4,
               ("price", "expected_coverage"): 5, ("index", "minimum_row_count"): 6}


def validate_daily_market_data(bars: DataFrame, index_rows: DataFrame, instruments: DataFrame,
                               dates: DataFrame, minimum: int = 1, min_ratio: float = 0.90) -> DataFrame:
    """The six daily checks per date (three without bars) and the date's status.

    Status is FAILED on any FAIL, else WARNING on any WARN, else SUCCESS. The
    bar-dependent checks come from one grouped pass over the bars.
    """
    per_date = bars.groupBy("trade_date", "instrument_id").agg(
        F.count(F.lit(1)).alias("_n"), negative_cells().alias("_neg"), F.count_if(ohlc_violation()).alias("_bad"))
    per_date = per_date.groupBy("trade_date").agg(
        F.sum("_n").cast("long").alias("_rows"), F.sum(F.col("_n") - 1).cast("long").alias("_dup"),
        F.sum("_neg").cast("long").alias("_neg"), F.sum("_bad").cast("long").alias("_bad"))
    index_counts = index_rows.groupBy("trade_date").agg(F.count(F.lit(1)).cast("long").alias("_index_rows"))
    expected = instruments.agg(F.count(F.lit(1)).cast("long").alias("_expected"))
    base = (dates.select("trade_date").join(per_date, "trade_date", "left")
            .join(index_counts, "trade_date", "left").crossJoin(expected))
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    idx = F.coalesce(F.col("_index_rows"), F.lit(0))
    ratio = F.try_divide(rows.cast("double"), F.nullif(F.col("_expected"), F.lit(0)).cast("double"))

    def check(subject, name, observed, result, present=F.lit(True)):
        return F.when(present, F.struct(F.lit(subject).alias("subject"), F.lit(name).alias("check_name"),
                                        observed.cast("long").alias("observed"), result.alias("result")))

    has_bars = rows > 0
    checks = F.array(
        check("price", "minimum_row_count", rows, F.when(rows < minimum, F.lit(WARN)).otherwise(F.lit(PASS))),
        check("price", "no_duplicate_keys", F.col("_dup"),
              F.when(F.col("_dup") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)), has_bars),
        check("price", "non_negative_columns", F.col("_neg"),
              F.when(F.col("_neg") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)), has_bars),
        check("price", "ohlc_relationship", F.col("_bad"),
              F.when(F.col("_bad") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)), has_bars),
        check("price", "expected_coverage", rows,
              F.when((F.col("_expected") <= 0) | (ratio < min_ratio), F.lit(WARN)).otherwise(F.lit(PASS))),
        check("index", "minimum_row_count", idx, F.when(idx < minimum, F.lit(WARN)).otherwise(F.lit(PASS))),
    )
    present = F.filter(checks, lambda c: c.isNotNull())
    status = (F.when(F.exists(present, lambda c: c["result"] == FAIL), F.lit("FAILED"))
              .when(F.exists(present, lambda c: c["result"] == WARN), F.lit("WARNING"))
              .otherwise(F.lit("SUCCESS")))
    return (base.select("trade_date", status.alias("status"), F.inline(present))
            .select("trade_date", F.lit("DAILY_PRICE").alias("data_domain"), "subject", "check_name", "observed",
                    "result", "status"))
