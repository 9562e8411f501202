"""Products to offer each customer, by matrix factorisation of all purchases.

Alternating least squares gives every customer and product a short vector;
their product says how well they fit. Each customer is then compared with the
whole catalogue, in blocks of products small enough to send to every task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fourfold.operators.keyed import top_k_per_group
from fourfold.sources.sinks import materialize, work_dir

CATALOGUE_BLOCK = 100_000  # products sent to the tasks at a time
SCORES_AT_ONCE = 4_000_000  # scores that a task holds at a time


def purchases(sales: DataFrame) -> DataFrame:
    """``(customer_id, product_id)``: who has bought what. Returns, guests and
    unknown products or quantities are no purchases."""
    bought = sales.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0")
    return bought.select("customer_id", "product_id").distinct()


def numbered(values: DataFrame, name: str, path: str) -> DataFrame:
    """Add ``name``: the numbers from 0 on, without gaps, in no set order.

    Rows are numbered where they lie and written to ``path``; only the number
    of rows of each task comes to the driver, to shift the next one's numbers.
    """
    placed = materialize(values.withColumn("place", F.monotonically_increasing_id()), path)
    task = F.shiftright("place", 33)
    sizes = placed.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).orderBy("task").collect()
    starts = np.cumsum([0] + [r["n"] for r in sizes])
    shifts = placed.sparkSession.createDataFrame(
        [(r["task"], int(s)) for r, s in zip(sizes, starts)], "task bigint, start bigint"
    )
    in_task = F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("task", task).join(F.broadcast(shifts), "task").select(
        *values.columns, (F.col("start") + in_task).cast("int").alias(name)
    )


def _best_of_block(products: np.ndarray, vectors: np.ndarray, k: int):
    """A function for ``mapInPandas`` that ranks one block of products for each customer."""
    order = np.argsort(products)
    products, vectors = products[order], vectors[order]
    step = max(1, SCORES_AT_ONCE // len(products))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                scores = np.stack(part["features"].to_numpy()).astype("float32") @ vectors.T
                for row, owned in enumerate(part["owned"]):
                    place = np.searchsorted(products, owned).clip(max=len(products) - 1)
                    scores[row, place[products[place] == owned]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                rows = np.repeat(np.arange(len(part)), top.shape[1])
                found = pd.DataFrame({
                    "customer": part["customer"].to_numpy()[rows], "product": products[top.ravel()],
                    "score": scores[rows, top.ravel()],
                })
                yield found[np.isfinite(found["score"])]

    return best


def recommend(bought: DataFrame, k: int = 10, factors: int = 10, strength: float = 1.0,
              regularisation: float = 0.3, rounds: int = 10, seed: int = 7) -> DataFrame:
    """``(customer_id, rank, product_id)``: the ``k`` products that suit each
    customer best, among those that others bought and this customer didn't.

    ``bought`` is as ``purchases`` gives it. A customer gets fewer only if
    fewer such products exist. ``strength`` says how much more a purchase
    weighs than a product not bought.
    """
    spark = bought.sparkSession
    folder = work_dir(spark, "recommend")
    pairs = materialize(bought, os.path.join(folder, "pairs"))
    customers = numbered(pairs.select("customer_id").distinct(), "customer", os.path.join(folder, "customers"))
    products = numbered(pairs.select("product_id").distinct(), "product", os.path.join(folder, "products"))
    coded = materialize(
        pairs.join(customers, "customer_id").join(products, "product_id").select(
            "customer", "product", F.lit(1.0).cast("float").alias("bought")
        ),
        os.path.join(folder, "coded"),
    )
    if coded.isEmpty():
        return spark.createDataFrame([], "customer_id string, rank int, product_id string")
    model = ALS(userCol="customer", itemCol="product", ratingCol="bought", implicitPrefs=True, rank=factors,
                alpha=strength, regParam=regularisation, maxIter=rounds, seed=seed).fit(coded)
    owned = coded.groupBy("customer").agg(F.collect_list("product").alias("owned"))
    profiles = materialize(
        model.userFactors.withColumnRenamed("id", "customer").join(owned, "customer"), os.path.join(folder, "profiles")
    )
    vectors = materialize(model.itemFactors, os.path.join(folder, "vectors"))
    best = None
    for start in range(0, products.count(), CATALOGUE_BLOCK):
        block = vectors.where(F.col("id").between(start, start + CATALOGUE_BLOCK - 1)).toPandas()
        ranked = profiles.mapInPandas(
            _best_of_block(block["id"].to_numpy(), np.stack(block["features"].to_numpy()).astype("float32"), k),
            "customer int, product int, score float",
        )
        best = ranked if best is None else best.unionByName(ranked)
    top = top_k_per_group(best, ["customer"], k, [F.desc("score"), F.asc("product")])
    return top.join(customers, "customer").join(products, "product").select("customer_id", "rank", "product_id")


def held_out_hits(bought: DataFrame, k: int = 10, **options) -> dict[str, float]:
    """How often a purchase hidden from the model is among the ``k`` products
    recommended, and how often among the ``k`` most bought that the customer lacks.

    One purchase of each customer with more than one is hidden.
    """
    spark = bought.sparkSession
    dealt = bought.withColumn("draw", F.xxhash64("customer_id", "product_id"))
    first = dealt.groupBy("customer_id").agg(F.min_by("product_id", "draw").alias("product_id"), F.count(F.lit(1)).alias("n"))
    hidden = materialize(first.where("n > 1").drop("n"), work_dir(spark, "hidden"))
    known = materialize(bought.join(hidden, ["customer_id", "product_id"], "left_anti"), work_dir(spark, "known"))
    tested = hidden.count()
    hits = recommend(known, k, **options).join(hidden, ["customer_id", "product_id"]).count()

    # the place of the hidden product among those the customer lacks, by buyers
    buyers = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    place = buyers.select("product_id", F.row_number().over(Window.orderBy(F.desc("buyers"), "product_id")).alias("place"))
    wanted = hidden.join(place, "product_id").select("customer_id", F.col("place").alias("wanted"))
    ahead = known.join(place, "product_id").join(wanted, "customer_id").where("place < wanted").groupBy("customer_id").count()
    popular = wanted.join(ahead, "customer_id", "left").where(F.col("wanted") - F.coalesce("count", F.lit(0)) <= k).count()
    return {"recommended": hits / tested, "most_bought": popular / tested}
