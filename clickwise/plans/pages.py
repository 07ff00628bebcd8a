"""Page analytics: where visitors go next, where their sessions begin and end, and which products
lead to a checkout or share their viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.operators import pages as P
from clickwise.operators.coviews import most_similar_audiences
from clickwise.operators.funnel import conversion_funnel
from clickwise.plans.sessions import GAP_MS
from clickwise.sources.tables import read_clicks


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each page follows each other page within a session, and with what share."""
    clicks = read_clicks(spark, tables_dir)
    return P.transitions(P.page_views(clicks), GAP_MS, sized_by=clicks)


def page_entry_exit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: views, sessions that began or ended there, and the share of one-click sessions."""
    return P.entries_and_exits(P.page_views(read_clicks(spark, tables_dir)), GAP_MS)


def product_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product page: viewers, and how many of them opened the cart and then checked out within an hour."""
    return conversion_funnel(read_clicks(spark, tables_dir))


def product_coviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewers also looked at: per product page, the five others whose audience overlaps most with its own."""
    return most_similar_audiences(read_clicks(spark, tables_dir))
