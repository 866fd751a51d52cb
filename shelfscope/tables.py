"""Schemas, primary keys and foreign keys for the warehouse, the flat layout and the raw inputs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame

UNKNOWN_GROUP = "Unknown"
GUEST_ACCOUNT = "CGUEST"
REVIEW_KEY = ("asin", "customer_id", "review_date")
REVIEW_VALUES = ("rating", "votes", "helpful")
PRODUCT_VALUES = ("title", "salesrank", "group_name")
DUMP_ORDER = ("file_id", "line_no")
BY_PRODUCT = ("asin",)
BY_CUSTOMER = ("customer_id",)
BY_ENTRY = ("entry_id",)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, schema, primary key and the parent table of each foreign key.

    `lookups` lists the indexed column sets that batches use to look up rows.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    foreign_keys: tuple[tuple[str, Table], ...] = ()
    lookups: Sequence[tuple[str, ...]] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, key: Iterable[str]) -> Table:
        """Create a table definition from the schema of `df`."""
        return cls(name, dict(df.dtypes), tuple(key))

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def depth(self) -> int:
        """Length of the longest foreign key chain starting at this table."""
        return max((parent.depth + 1 for _, parent in self.foreign_keys), default=0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in schema order and cast them to their declared types."""
        casts = (
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return df.selectExpr(*casts)

    def __repr__(self) -> str:
        return f"Table({self.name})"


def group_by_dependency_level(tables: Iterable[Table]) -> list[list[Table]]:
    """Group tables by dependency level, so that each comes after every table it references."""
    sorted_tables = sorted(tables, key=lambda table: table.depth)
    return [
        list(level)
        for _, level in groupby(sorted_tables, key=lambda table: table.depth)
    ]


REVIEW_KEY_COLUMNS = {"asin": "string", "customer_id": "string", "review_date": "date"}
RAW_REVIEW_COLUMNS = {**REVIEW_KEY_COLUMNS, **dict.fromkeys(REVIEW_VALUES, "bigint")}

# Warehouse tables.

PRODUCT_GROUP = Table(
    "product_group", {"group_id": "bigint", "group_name": "string"}, key=("group_id",)
)
CATEGORY = Table(
    "category",
    {"category_id": "bigint", "category_name": "string"},
    key=("category_id",),
)
REVIEWER = Table(
    "reviewer", {"customer_id": "string"}, key=("customer_id",), lookups=[BY_CUSTOMER]
)
PRODUCT = Table(
    "product",
    {"asin": "string", "title": "string", "salesrank": "int", "group_id": "bigint"},
    key=("asin",),
    foreign_keys=(("group_id", PRODUCT_GROUP),),
    lookups=[BY_PRODUCT, ("group_id",)],
)
PRODUCT_CATEGORY = Table(
    "product_category",
    {"asin": "string", "category_id": "bigint"},
    key=("asin", "category_id"),
    foreign_keys=(("asin", PRODUCT), ("category_id", CATEGORY)),
    lookups=[("asin", "category_id"), BY_PRODUCT, ("category_id",)],
)
PRODUCT_SIMILAR = Table(
    "product_similar",
    {"asin": "string", "similar_asin": "string"},
    key=("asin", "similar_asin"),
    foreign_keys=(("asin", PRODUCT), ("similar_asin", PRODUCT)),
    lookups=[("asin", "similar_asin"), BY_PRODUCT, ("similar_asin",)],
)
REVIEW = Table(
    "review",
    {**REVIEW_KEY_COLUMNS, **dict.fromkeys(REVIEW_VALUES, "int")},
    key=REVIEW_KEY,
    foreign_keys=(("asin", PRODUCT), ("customer_id", REVIEWER)),
    lookups=[REVIEW_KEY, BY_PRODUCT, BY_CUSTOMER],
)
WAREHOUSE_TABLES = (
    PRODUCT_GROUP,
    CATEGORY,
    REVIEWER,
    PRODUCT,
    PRODUCT_CATEGORY,
    PRODUCT_SIMILAR,
    REVIEW,
)

# Flat layout: denormalized group names, source category IDs, and no review deduplication.

FLAT_PRODUCTS = Table(
    "products",
    {
        "asin": "string",
        "product_id": "int",
        "title": "string",
        "group_name": "string",
        "salesrank": "int",
    },
    key=("asin",),
)
FLAT_CATEGORIES = Table(
    "categories", {"category_id": "int", "path": "string"}, key=("category_id",)
)
FLAT_CUSTOMERS = Table("customers", REVIEWER.columns, key=REVIEWER.key)
FLAT_PRODUCT_CATEGORIES = Table(
    "product_categories",
    {"asin": "string", "category_id": "int"},
    key=("asin", "category_id"),
    foreign_keys=(("asin", FLAT_PRODUCTS), ("category_id", FLAT_CATEGORIES)),
)
FLAT_PRODUCT_SIMILAR = Table(
    "product_similar",
    PRODUCT_SIMILAR.columns,
    key=PRODUCT_SIMILAR.key,
    foreign_keys=(("asin", FLAT_PRODUCTS), ("similar_asin", FLAT_PRODUCTS)),
)
FLAT_REVIEWS = Table(
    "reviews",
    {"review_id": "bigint", **REVIEW.columns},
    key=("review_id",),
    foreign_keys=(("asin", FLAT_PRODUCTS), ("customer_id", FLAT_CUSTOMERS)),
)
FLAT_TABLES = (
    FLAT_PRODUCTS,
    FLAT_CATEGORIES,
    FLAT_CUSTOMERS,
    FLAT_PRODUCT_CATEGORIES,
    FLAT_PRODUCT_SIMILAR,
    FLAT_REVIEWS,
)

# Raw inputs. Values are not validated, and a feed may deliver an entry more than once.

DUMP_LINES = Table(
    "dump_lines",
    {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    key=DUMP_ORDER,
)
REVIEW_FEED = Table(
    "review_feed",
    {
        "entry_id": "bigint",
        "received_at": "timestamp_ntz",
        **RAW_REVIEW_COLUMNS,
        "omitted": "array<string>",
    },
    key=("entry_id",),
)
PRODUCT_FEED = Table(
    "product_feed",
    {
        "entry_id": "bigint",
        "crawled_at": "timestamp_ntz",
        "asin": "string",
        "title": "string",
        "salesrank": "bigint",
        "group_name": "string",
    },
    key=("entry_id",),
)
REMOVAL_REQUESTS = Table(
    "removal_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "target_kind": "string",
        "target_key": "string",
    },
    key=("request_id",),
)

# Unmoderated marketplace reviews. Load jobs do not read them, but purges must include them.

MARKETPLACE_REVIEW = Table(
    "marketplace_review", {"review_id": "bigint", **REVIEW.columns}, key=("review_id",)
)
