"""Products that the same customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.orders import normalize_product

#: A customer's products are paired in blocks of about so many, each pair of blocks on its own.
BLOCK = 500

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH c AS (SELECT DISTINCT id_cliente, upper(regexp_replace(trim(produto), '\\s+', ' ', 'g')) AS produto
           FROM pedidos WHERE id_cliente IS NOT NULL AND produto IS NOT NULL),
     n AS (SELECT produto, COUNT(*) AS clientes FROM c GROUP BY 1),
     p AS (SELECT a.produto AS produto_a, b.produto AS produto_b, COUNT(*) AS clientes
           FROM c a JOIN c b ON a.id_cliente = b.id_cliente AND a.produto < b.produto GROUP BY 1, 2)
SELECT p.*, a.clientes AS clientes_a, b.clientes AS clientes_b,
       p.clientes * (SELECT COUNT(DISTINCT id_cliente) FROM c) / (a.clientes * b.clientes) AS lift
FROM p JOIN n a ON a.produto = produto_a JOIN n b ON b.produto = produto_b
"""


def pairs_within(items: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """a and b (a < b) for each two of a group's distinct items, once per group that has both.

    ``items`` has one row per group and item. A group's items are dealt into blocks, and two items meet
    where their blocks do, so the pairs of one large group are made by many tasks.
    """
    sizes = items.groupBy(F.col(group).alias("of")).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    large = sizes.where("blocks > 1")  # few, so most rows need no partner in this join
    dealt = items.join(large, F.col(group) == F.col("of"), "left").select(
        F.col(group).alias("group"), F.col(item).alias("item"), F.coalesce("blocks", F.lit(1)).alias("blocks")
    )
    own = F.pmod(F.xxhash64("item"), "blocks").cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("group", F.col("item").alias("a"), own.alias("x"), every.alias("y"))
    right = dealt.select("group", F.col("item").alias("b"), every.alias("x"), own.alias("y"))
    return left.join(right, ["group", "x", "y"]).where("a < b").select("a", "b")


def products_bought_together(orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each two products that at least one customer ordered, with their customers and lift.

    Products go by their canonical spelling. ``lift`` is how many times more customers have both than
    if the products were chosen independently: clientes * all customers / (clientes_a * clientes_b).
    """
    named = orders.where("id_cliente is not null and produto is not null")
    bought = named.select("id_cliente", normalize_product().alias("produto")).distinct()
    customers = named.select("id_cliente").distinct().count()
    # Numbers in the names' order stand for the names until the pairs are counted.
    products = bought.groupBy("produto").agg(F.count("*").alias("clientes")).orderBy("produto").checkpoint()
    products = products.withColumn("numero", F.monotonically_increasing_id())
    numbered = bought.join(products, "produto").select("id_cliente", "numero")
    counted = pairs_within(numbered, "id_cliente", "numero", block).groupBy("a", "b").agg(F.count("*").alias("clientes"))

    def named_as(end: str) -> DataFrame:
        return products.select(
            F.col("numero").alias(end), F.col("produto").alias(f"produto_{end}"), F.col("clientes").alias(f"clientes_{end}")
        )

    lift = F.col("clientes") * F.lit(float(customers)) / (F.col("clientes_a") * F.col("clientes_b"))
    return (
        counted.join(named_as("a"), "a")
        .join(named_as("b"), "b")
        .select("produto_a", "produto_b", "clientes", "clientes_a", "clientes_b", lift.alias("lift"))
    )
