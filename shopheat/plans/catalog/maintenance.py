"""Product catalog maintenance: mismatch audits and upserts from event data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.columns import is_non_empty
from shopheat.jobs import job
from shopheat.operators.counting import count_by, sum_by
from shopheat.schemas import PRODUCT_KEYS, TABLE_SCHEMAS
from shopheat.sinks.change_table import ChangeTable
from shopheat.sources.events import product_events
from shopheat.sources.tables import read_tables
from shopheat.storage.scratch import materialize, scratch_path

NEW_PRODUCT_WEIGHT = 1
_ATTRIBUTE_COLUMNS = ("product_name", "category")


def _nest_catalog_values(catalog: DataFrame) -> DataFrame:
    """Nest catalog values in a `listed` struct, which a left join leaves null for new products."""
    return catalog.select(
        "product_id", F.struct(*_ATTRIBUTE_COLUMNS, "weight").alias("listed")
    )


def _differs_from_catalog(col_name: str) -> Column:
    return ~F.col(col_name).eqNullSafe(F.col("listed")[col_name])


def find_catalog_mismatches(browse: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the (id, name, category) combinations in events that do not match the catalog."""
    variants = count_by(
        browse.filter(F.col("product_id").isNotNull()), PRODUCT_KEYS, "event_count"
    )
    products = sum_by(variants, ["product_id"], "event_count", "product_events").join(
        _nest_catalog_values(catalog), "product_id", "left"
    )
    issue = (
        F.when(F.col("listed").isNull(), "unknown_product")
        .when(
            _differs_from_catalog("product_name") & _differs_from_catalog("category"),
            "name_and_category",
        )
        .when(_differs_from_catalog("product_name"), "name")
        .when(_differs_from_catalog("category"), "category")
    )
    mismatches = variants.join(products, "product_id").filter(issue.isNotNull())
    return mismatches.select(
        *PRODUCT_KEYS,
        issue.alias("issue"),
        "event_count",
        (F.col("event_count") / F.col("product_events")).alias("product_share"),
    )


def compute_catalog_upserts(browse: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows to upsert so that the catalog has the latest attributes seen in events.

    Name and category each take their latest non-empty value.
    """

    def latest_non_empty(col_name: str) -> Column:
        return F.max(F.when(is_non_empty(col_name), F.struct("seen", col_name)))[
            col_name
        ].alias(col_name)

    variants = (
        product_events(browse)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.max("event_time").alias("seen"))
    )
    latest_values = variants.groupBy("product_id").agg(
        *map(latest_non_empty, _ATTRIBUTE_COLUMNS)
    )
    merged = latest_values.join(
        _nest_catalog_values(catalog), "product_id", "left"
    ).withColumns(
        {
            col_name: F.coalesce(col_name, F.col("listed")[col_name])
            for col_name in _ATTRIBUTE_COLUMNS
        }
    )
    is_new = F.col("listed").isNull()
    return merged.filter(
        is_new
        | _differs_from_catalog("product_name")
        | _differs_from_catalog("category")
    ).select(
        *PRODUCT_KEYS,
        F.coalesce("listed.weight", F.lit(NEW_PRODUCT_WEIGHT)).alias("weight"),
        F.when(is_new, "inserted").otherwise("updated").alias("merge_result"),
    )


def open_catalog_table(initial_catalog: DataFrame, path: str) -> ChangeTable:
    """Open the catalog table at `path`, initializing it from `initial_catalog` if it is new."""
    schema = TABLE_SCHEMAS["product_catalog"]
    table = ChangeTable(initial_catalog.sparkSession, path, schema, keys=["product_id"])
    if not table.next_version():
        table.write(initial_catalog, version=0)
    return table


def update_catalog(browse: DataFrame, table: ChangeTable) -> DataFrame:
    """Upsert the changed rows and return the full catalog with each product's `merge_result`."""
    changes = materialize(compute_catalog_upserts(browse, table.read()))
    table.write(changes, table.next_version())
    merge_results = changes.select("product_id", "merge_result")
    return (
        table.read()
        .join(merge_results, "product_id", "left")
        .fillna({"merge_result": "unchanged"})
    )


@job
def catalog_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event names and categories that differ from the catalog and split product counts."""
    return find_catalog_mismatches(
        *read_tables(spark, data_dir, "browse_events", "product_catalog")
    )


@job
def catalog_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new products and the latest names and categories from events into a stored catalog."""
    browse, catalog = read_tables(spark, data_dir, "browse_events", "product_catalog")
    path = f"{output_dir or scratch_path(spark, 'catalog')}/product_catalog"
    return update_catalog(browse, open_catalog_table(catalog, path))
