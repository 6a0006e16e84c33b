"""Product revenue reports: best sellers, ABC classification, margins and discount response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.dates import month_start
from storeflow.functions.money import (
    MONEY_TYPE,
    charged_cents,
    sum_charged_amount,
    from_cents,
    line_total_cents,
    safe_divide,
    to_cents,
    sum_cents_as_money,
)
from storeflow.operators.cleaning import (
    filter_dated_valid_sales,
    get_price_list,
    filter_valid_sales,
)
from storeflow.toolkit.lookup import join_dimension
from storeflow.toolkit.ranking import with_running_total

TOP_PRODUCTS = 10

# A product is class A, or else B, if higher-ranked products account for less than this percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products(
    sales: DataFrame, products: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the known products with the highest charged revenue, breaking ties by lowest product id."""
    product_revenue = products.select("product_id", "product_name", "category").join(
        _revenue_by_product(sales), "product_id"
    )
    return product_revenue.orderBy(F.desc("revenue"), "product_id").limit(top_n)


def top_products_per_store(
    sales: DataFrame, stores: DataFrame, products: DataFrame, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the `top_products` for each known store, ranked from 1."""
    store_product_revenue = sales.groupBy("store_id", "product_id").agg(
        F.sum(charged_cents()).alias("cents")
    )
    product_dim = products.select("product_id", "product_name", "category")
    enriched = join_dimension(
        store_product_revenue, product_dim, "product_id", "inner", keys_like=sales
    )
    # Spark applies the limit on both sides of the shuffle, so a store's task gets few rows per mapper.
    position = F.row_number().over(
        Window.partitionBy("store_id").orderBy(F.desc("cents"), "product_id")
    )
    top_ranked = enriched.withColumn("position", position).filter(
        F.col("position") <= top_n
    )
    return top_ranked.join(stores, "store_id", "left_semi").select(
        "store_id",
        "position",
        *product_dim.columns,
        from_cents(F.col("cents")).alias("revenue"),
    )


def abc_classes(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Rank known products with positive charged revenue and add their cumulative share and ABC class."""
    product_revenue = (
        _revenue_by_product(sales)
        .filter(F.col("revenue") > 0)
        .join(products, "product_id", "left_semi")
    )
    ranked = with_running_total(
        product_revenue, [F.desc("revenue"), "product_id"], "revenue"
    )
    preceding_total = F.col("running_total") - F.col("revenue")
    grand_total = F.col("grand_total")
    abc_class = (
        F.when(preceding_total * 100 < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_total * 100 < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    share = safe_divide(F.col("running_total"), grand_total).alias("cumulative_share")
    return ranked.select(
        "product_id", "position", "revenue", share, abc_class.alias("abc_class")
    )


def category_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute units, repriced revenue, cost and margin per month and category for products with a price and a cost."""
    price_list = get_price_list(products, "cost", "category").dropna(
        subset=["price", "cost"]
    )
    unit_costs = price_list.select(
        "product_id", "price", "category", to_cents("cost").alias("cost_cents")
    )
    totals = (
        join_dimension(
            filter_dated_valid_sales(sales), unit_costs, "product_id", "inner"
        )
        .groupBy(month_start("transaction_date").alias("month"), "category")
        .agg(
            F.sum("quantity").alias("units"),
            sum_cents_as_money(line_total_cents("price").cast("bigint")).alias(
                "revenue"
            ),
            sum_cents_as_money(F.col("cost_cents") * F.col("quantity")).alias(
                "cost_of_goods"
            ),
        )
    )
    margin = (F.col("revenue") - F.col("cost_of_goods")).cast(MONEY_TYPE)
    return totals.withColumns(
        {"margin": margin, "margin_rate": safe_divide(margin, F.col("revenue"))}
    )


def discount_response(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fit an OLS regression of quantity on discount for each known product sold at multiple discount levels."""
    quantity = F.col("quantity").cast("double")
    discount = F.col("discount_pct").cast("double")
    product_stats = (
        filter_valid_sales(sales)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("sale_rows"),
            (F.min("discount_pct") < F.max("discount_pct")).alias("discount_varies"),
            (F.min("quantity") < F.max("quantity")).alias("quantity_varies"),
            F.avg(discount).alias("mean_discount"),
            F.avg(quantity).alias("mean_quantity"),
            F.var_pop(discount).alias("discount_variance"),
            F.var_pop(quantity).alias("quantity_variance"),
            F.covar_pop(discount, quantity).alias("covariance"),
        )
    )
    slope = F.col("covariance") / F.col("discount_variance")
    r_squared = F.least(
        slope * F.col("covariance") / F.col("quantity_variance"), F.lit(1.0)
    )
    return (
        product_stats.filter("discount_varies")
        .join(products, "product_id", "left_semi")
        .select(
            "product_id",
            "sale_rows",
            slope.alias("slope"),
            (F.col("mean_quantity") - slope * F.col("mean_discount")).alias(
                "intercept"
            ),
            F.when(F.col("quantity_varies"), r_squared).alias("r_squared"),
        )
    )


def _revenue_by_product(sales: DataFrame) -> DataFrame:
    """Aggregate charged revenue per product before any join, to avoid skew from best sellers."""
    return sales.groupBy("product_id").agg(sum_charged_amount().alias("revenue"))
