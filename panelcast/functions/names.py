"""Names derived from a ticker or a series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL_PREFIX = "model_"
LABEL_LENGTH = 12


def extract_series(ticker: Column | str = "ticker") -> Column:
    """Return the ticker prefix before the first '-', or the whole ticker if there is none."""
    return F.substring_index(ticker, "-", 1)


def to_model_name(series: Column | str = "series_ticker") -> Column:
    """Return the registered model name for a series."""
    return F.concat(F.lit(MODEL_PREFIX), series)


def to_export_name(name: Column | str = "series_ticker") -> Column:
    """Replace '/' with '_' so that a name can be used in file paths."""
    return F.translate(name, "/", "_")


def to_short_label(ticker: Column | str = "ticker") -> Column:
    """Return the ticker suffix, which distinguishes the contracts of a series in chart labels."""
    return F.right(ticker, F.lit(LABEL_LENGTH))
