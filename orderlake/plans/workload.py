"""The order workload as one object: each layer is built once, on demand.

``OrderWorkload`` holds the three raw source tables and a run context and
exposes every Silver and Gold frame as a lazily built property, so a
report asks for the frame it needs and Catalyst sees a single plan from the
raw scans up.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..context import RunContext
from ..operators.quality import accepted
from ..sources.staging import briefly_kept, stage
from ..sources.tables import DATE_DIM, ORDER_ITEM_OPTIONS, ORDER_ITEMS, read_sources
from . import customers, gold, silver

# Context of the reporting queries: fixed identifiers so results are repeatable.
DEFAULT_CONTEXT = RunContext(load_date="2024-02-21", run_id="00000000-0000-0000-0000-000000000000",
                             processed_at_utc="2024-02-21T00:00:00+00:00")


class OrderWorkload:
    """Silver and Gold frames derived from the raw source tables."""

    def __init__(self, sources: dict[str, DataFrame], ctx: RunContext = DEFAULT_CONTEXT,
                 stage_dir: str | None = None, staged: frozenset[str] = frozenset()):
        """``stage_dir``: a shared folder where the frames named in ``staged`` are stored once.

        Name a frame when the requested result reads it more than once
        (``silver_order_items``, ``silver_order_item_options``,
        ``fact_order_line``, ``fact_order``); it is then computed once and
        read back from storage by every consumer.
        """
        self.sources = sources
        self.ctx = ctx
        self.stage_dir = stage_dir
        self.staged = staged

    def _staged(self, df: DataFrame, name: str) -> DataFrame:
        if self.stage_dir is None or name not in self.staged:
            return df
        return stage(df, f"{self.stage_dir.rstrip('/')}/{name}")

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, ctx: RunContext = DEFAULT_CONTEXT,
                    stage_dir: str | None = None, staged: frozenset[str] = frozenset()) -> "OrderWorkload":
        return cls(read_sources(spark, root), ctx, stage_dir, staged)

    @property
    def spark(self) -> SparkSession:
        return self.sources[ORDER_ITEMS].sparkSession

    # Silver
    @cached_property
    def silver_dates(self) -> DataFrame:
        return silver.silver_date_dim(self.sources[DATE_DIM])

    @cached_property
    def silver_items(self) -> DataFrame:
        return self._staged(silver.silver_order_items(self.sources[ORDER_ITEMS], self.silver_dates),
                            "silver_order_items")

    @cached_property
    def silver_options(self) -> DataFrame:
        return self._staged(silver.silver_order_item_options(self.sources[ORDER_ITEM_OPTIONS], self.silver_items),
                            "silver_order_item_options")

    @property
    def accepted_items(self) -> DataFrame:
        return accepted(self.silver_items)

    # Gold
    @cached_property
    def option_summary(self) -> DataFrame:
        return gold.option_summary(self.silver_options)

    @cached_property
    def fact_order_line(self) -> DataFrame:
        return self._staged(gold.fact_order_line(self.silver_items, self.option_summary, self.silver_dates),
                            "fact_order_line")

    @cached_property
    def fact_order(self) -> DataFrame:
        return self._staged(gold.fact_order(self.fact_order_line), "fact_order")

    @cached_property
    def order_header_conflicts(self) -> DataFrame:
        return gold.order_header_conflicts(self.accepted_items)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return gold.daily_sales(self.fact_order_line)

    @cached_property
    def analysis_date(self) -> DataFrame:
        return customers.analysis_date(self.fact_order)

    @cached_property
    def customer_measures(self) -> DataFrame:
        return customers.customer_measures(self.fact_order, self.ctx)

    @cached_property
    def customer_profile(self) -> DataFrame:
        return customers.customer_profile(self.customer_measures)

    @cached_property
    def customer_daily_clv(self) -> DataFrame:
        return customers.customer_daily_clv(self.fact_order)

    @cached_property
    def reconciliation_checks(self) -> DataFrame:
        """The checks, run at once: option totals and fact lines are kept dealt out by order until all are done."""
        with ExitStack() as kept:
            summary = kept.enter_context(briefly_kept(self.option_summary))
            summary.count()  # so that they are known to be dealt out by order
            lines = kept.enter_context(briefly_kept(gold.fact_order_line(self.silver_items, summary, self.silver_dates)))
            lines.count()
            orders = self._staged(gold.fact_order(lines), "fact_order")
            checks = gold.reconciliation_checks(self.silver_items, self.silver_options, summary, lines, orders,
                                                customers.customer_measures(orders, self.ctx), gold.daily_sales(lines))
            return self.spark.createDataFrame(checks.collect(), checks.schema)
