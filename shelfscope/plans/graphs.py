"""Graph jobs over a warehouse's similar-product links and its dump's category paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.graph import communities, components, doubling, pagerank, spreading
from shelfscope.ingest import strict
from shelfscope.sources.dump_files import read_dump_lines
from shelfscope.sources.warehouse import Warehouse
from shelfscope.tables import PRODUCT, PRODUCT_GROUP, PRODUCT_SIMILAR


def _read_graph_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Warehouse(spark, data_dir).read_all(PRODUCT, PRODUCT_SIMILAR)


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the similar-product graph."""
    return components.similar_components(*_read_graph_tables(spark, data_dir))


def similar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely linked product communities, finer-grained than connected components."""
    return communities.similar_communities(*_read_graph_tables(spark, data_dir))


def similar_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the similar-product graph."""
    return pagerank.similar_pagerank(*_read_graph_tables(spark, data_dir))


def hops_to_best_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's nearest top-ten seller and the number of hops to it."""
    return spreading.hops_to_best_seller(*_read_graph_tables(spark, data_dir))


def better_seller_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terminal product reached by repeatedly following the top better-selling link."""
    return doubling.better_seller_chain(*_read_graph_tables(spark, data_dir))


def infer_group_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a group for each product in the Unknown group by propagating labels along links."""
    tables = Warehouse(spark, data_dir).read_all(
        PRODUCT, PRODUCT_GROUP, PRODUCT_SIMILAR
    )
    return spreading.infer_group_from_links(*tables)


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category closure table: every ancestor-descendant pair and its distance."""
    paths = strict.parse(read_dump_lines(spark, data_dir), ["path"]).paths
    return doubling.category_closure(strict.path_edges(paths))
