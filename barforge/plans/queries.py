"""One function per named job, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as Parquet (``minute_candles``,
``day_files``, ``instruments``, ``macro_quotes``, ``ingest_log``). Jobs that
store output write under a fresh folder in the session's shared work folder
and return what they stored, read back.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace as _replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.operators import bars as B
from barforge.operators import evaluation as E
from barforge.operators import features as FE
from barforge.operators import labels as L
from barforge.operators import splits as S
from barforge.plans.load import load_bars as run_load, minute_rows, raw_bars, within_years
from barforge.session import cut_lineage, ensure_utc, fresh_path
from barforge.sources import archive as A
from barforge.sources import candles as C
from barforge.sources import ingest as I
from barforge.sources import macro as M
from barforge.sources import storage as ST
from barforge.streaming import bars as SB

log = logging.getLogger(__name__)
# Labels of the single-purpose label jobs use the library's documented default threshold.
DIRECTION_CFG = L.LabelConfig(threshold=0.0005)


# --- sources and bar building -------------------------------------------------


# --- storage ------------------------------------------------------------------


# --- features -----------------------------------------------------------------


# --- labels -------------------------------------------------------------------


# --- splits -------------------------------------------------------------------


# --- evaluation on rule predictions --------------------------------------------


# --- strategy backtest ----------------------------------------------------------


# --- models -------------------------------------------------------------------


# --- streaming ------------------------------------------------------------------
