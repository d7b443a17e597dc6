"""A lazy view of every modelled table of one event log.

``EventTables`` derives each table on first access from the raw log, or reads
it from a folder written by ``build_all_tables``. Attributes are lazy
DataFrames. A job that reads a step along several paths names it in
``write_once``: the step is then written as Parquet on first use and read back
from there, so it is computed once and later reads scan only their columns.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import model, rollups
from cartwheel.session import work_dir
from cartwheel.sources.events import read_event_log, read_table
from cartwheel.sources.tables import stored_by_key

# Names of the eleven modelled tables, in build order.
TABLE_NAMES = ["fact_events", "dim_product", "dim_category", "session_summary", "session_product_funnel",
               "agg_daily_funnel", "agg_product_metrics", "agg_category_metrics", "agg_brand_metrics",
               "agg_price_band_metrics", "agg_user_metrics"]

# Columns of the fact that the other tables and most reports are derived from.
BASE_COLUMNS = ["event_time", "event_date", "event_type", "product_id", "category_id", "category_code", "brand", "price",
                "price_band", "user_id", "user_session"]


class EventTables:
    """The modelled tables of one raw event log, each derived lazily."""

    def __init__(self, raw: DataFrame | None = None, stored: dict[str, DataFrame] | None = None,
                 write_once: tuple[str, ...] = (), fact_columns: list[str] = BASE_COLUMNS, whole_sessions: bool = False):
        self._raw = raw
        self._stored = dict(stored or {})
        self._write_once = write_once
        self._fact_columns = fact_columns
        # a given fact says whether it is stored by session; one written here is, unless it is written without its sessions
        self._whole_sessions = whole_sessions or (
            "fact_events" in write_once and "fact_events" not in self._stored and "user_session" in fact_columns)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, write_once: tuple[str, ...] = (),
                    fact_columns: list[str] = BASE_COLUMNS) -> "EventTables":
        """Tables of the deliveries stored in ``data_dir``.

        Steps named in ``write_once`` go to fresh folders under the shared checkpoint folder when they
        are first used; of the fact, only ``fact_columns`` do.
        """
        return cls(read_event_log(spark, data_dir), write_once=write_once, fact_columns=fact_columns)

    @classmethod
    def from_built(cls, spark: SparkSession, root: str) -> "EventTables":
        """Tables read back from a folder written by ``build_all_tables``."""
        return cls(stored={name: spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in TABLE_NAMES})

    def _get(self, name: str, build):
        if name in self._stored:
            return self._stored[name]
        df = build()
        if name not in self._write_once:
            return df
        if name == "fact_events":
            df = df.select(*self._fact_columns)
        path = work_dir(df.sparkSession, name)
        if name == "fact_events" and self._whole_sessions:
            return stored_by_key(df, path, "user_session")
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    @property
    def raw(self) -> DataFrame:
        if self._raw is None:
            raise ValueError("these tables were read back without their raw events")
        return self._raw

    @cached_property
    def fact(self) -> DataFrame:
        # a written fact keeps sessions together, which takes less room and saves the shuffles of what is grouped by session
        once = "fact_events" in self._write_once
        return self._get("fact_events", lambda: model.fact_events(
            self.raw, by_date=once and not self._whole_sessions, by_session=self._whole_sessions))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: model.dim_product(self.fact))

    @cached_property
    def dim_category(self) -> DataFrame:
        return self._get("dim_category", lambda: model.dim_category(self.dim_product))

    @cached_property
    def sessions(self) -> DataFrame:
        return self._get("session_summary", lambda: model.session_summary(self.fact))

    @cached_property
    def pairs(self) -> DataFrame:
        return self._get("session_product_funnel", lambda: model.session_product_funnel(
            self.fact, whole_sessions=self._whole_sessions))

    @cached_property
    def event_summary(self) -> DataFrame:
        """Clean events per (product, category_code, brand, price_band): the input of four rollups."""
        return self._get("event_summary", lambda: rollups.event_summary(self.fact))

    @cached_property
    def pair_summary(self) -> DataFrame:
        """Pair flag counts per (product, category_code, brand, price_band)."""
        return self._get("pair_summary", lambda: rollups.pair_summary(self.pairs))

    @cached_property
    def daily(self) -> DataFrame:
        return self._get("agg_daily_funnel", lambda: rollups.daily_funnel(self.fact))

    @cached_property
    def products(self) -> DataFrame:
        return self._get("agg_product_metrics",
                         lambda: rollups.product_metrics(self.dim_product, self.event_summary, self.pair_summary))

    @cached_property
    def categories(self) -> DataFrame:
        return self._get("agg_category_metrics", lambda: rollups.category_metrics(self.event_summary, self.pair_summary))

    @cached_property
    def brands(self) -> DataFrame:
        return self._get("agg_brand_metrics", lambda: rollups.brand_metrics(self.event_summary, self.pair_summary))

    @cached_property
    def bands(self) -> DataFrame:
        return self._get("agg_price_band_metrics", lambda: rollups.price_band_metrics(self.event_summary, self.pair_summary))

    @cached_property
    def users(self) -> DataFrame:
        return self._get("agg_user_metrics", lambda: rollups.user_metrics(self.fact))

    def table(self, name: str) -> DataFrame:
        """One modelled table by its stored name."""
        attr = {"fact_events": "fact", "dim_product": "dim_product", "dim_category": "dim_category",
                "session_summary": "sessions", "session_product_funnel": "pairs", "agg_daily_funnel": "daily",
                "agg_product_metrics": "products", "agg_category_metrics": "categories",
                "agg_brand_metrics": "brands", "agg_price_band_metrics": "bands",
                "agg_user_metrics": "users"}[name]
        return getattr(self, attr)


def input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A non-event input table of the folder, such as the analyst's questions."""
    return read_table(spark, data_dir, name)
