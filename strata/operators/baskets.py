"""Which products are bought by the same customers.

Pairing the products of each customer is quadratic in the size of a basket, and a reseller
buys nearly everything. So the customers with the largest baskets are not paired up. Each
product carries a bit for each of them instead, and the customers that two products share among
them are the bits that both have.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join
from strata.sources.files import read_table
from strata.sources.workspace import new_work_path

#: Customers whose baskets are kept as bits. The result doesn't depend on it.
LARGEST = 8


def _from_largest(classes: list, most: int) -> list[tuple[int, str, int]]:
    """For each set of bits, the products that share most of them, in order of rank.

    ``classes`` has the first products by name of each set. One more than ``most`` is listed, as a
    product may find itself.
    """
    out = []
    for bits in {r["bits"] for r in classes}:
        ranked = sorted((-(bits & r["bits"]).bit_count(), r["product_name"].encode(), r["product_name"]) for r in classes if bits & r["bits"])
        out += [(bits, name, -shared) for shared, _, name in ranked[:most + 1]]
    return out


def bought_together(purchases: DataFrame, most: int = 5) -> DataFrame:
    """For each product the ``most`` others with the most customers in common, ties by name.

    ``purchases`` has ``customer_id`` and ``product_name``; repeated rows count once, and products
    without a name don't count. ``share`` is that of the product's own customers. Products that
    share no customer with another are absent.
    """
    spark = purchases.sparkSession
    path = new_work_path(spark, "baskets")
    purchases.where("product_name <> '' and customer_id is not null").select("customer_id", "product_name").distinct().write.parquet(path)
    bought = read_table(spark, path)
    largest = [r[0] for r in bought.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").limit(LARGEST).collect()]
    bit = F.coalesce(*[F.when(F.col("customer_id") == c, F.lit(1 << i)) for i, c in enumerate(largest)], F.lit(0)).cast("long")
    products = bought.groupBy("product_name").agg(F.count(F.lit(1)).alias("customers"), F.bit_or(bit).alias("bits"))

    others = bought.where(~F.col("customer_id").isin(largest)) if largest else bought
    pairs = (others.join(others.withColumnRenamed("product_name", "also_bought"), "customer_id").where("product_name < also_bought")
             .groupBy("product_name", "also_bought").agg(F.count(F.lit(1)).alias("n")))
    bits_of = products.select("product_name", "bits")
    pairs = pairs.join(bits_of, "product_name").join(bits_of.select(F.col("product_name").alias("also_bought"), F.col("bits").alias("theirs")), "also_bought")
    total = (F.col("n") + F.bit_count(F.col("bits").bitwiseAND(F.col("theirs")))).alias("shared_customers")
    both = F.explode(F.array(F.struct("product_name", "also_bought"), F.struct(F.col("also_bought").alias("product_name"), F.col("product_name").alias("also_bought"))))
    found = pairs.select(both.alias("p"), total).select("p.*", "shared_customers")

    # A product that only the largest baskets connect is among the first of them, or not among the first at all.
    first = Window.partitionBy("bits").orderBy("product_name")
    classes = bits_of.where("bits <> 0").withColumn("at", F.row_number().over(first)).where(F.col("at") <= most + 1).collect()
    listed = spark.createDataFrame(_from_largest(classes, most), "bits long, also_bought string, shared_customers long")
    found = found.unionByName(lookup_join(bits_of, listed, "bits").where("product_name <> also_bought").select(*found.columns))

    found = found.groupBy("product_name", "also_bought").agg(F.max("shared_customers").alias("shared_customers"))
    order = Window.partitionBy("product_name").orderBy(F.desc("shared_customers"), "also_bought")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(products, "product_name").select("product_name", "rank", "also_bought", F.col("shared_customers").cast("long").alias("shared_customers"),
                                                        (F.col("shared_customers") / F.col("customers")).alias("share"))
