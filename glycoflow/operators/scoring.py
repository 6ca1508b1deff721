"""Table scoring with saved networks: Arrow batches through NumPy, in parallel tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from glycoflow import config as C
from glycoflow.functions.columns import sigmoid
from glycoflow.operators.network import forward_inference
from glycoflow.session import ship_package


def score_logits(df: DataFrame, models: dict[int, tuple[dict, str]], keep: list[str],
                 features: tuple[str, ...] = C.MODEL_FEATURES, with_model_id: bool = False) -> DataFrame:
    """``keep`` columns (plus ``model_id``) and the logit of each row under each model.

    Missing features are 0. The weights are broadcast once; every Arrow batch
    is scored with one matrix product per layer, in inference mode.
    """
    spark = df.sparkSession
    ship_package(spark)
    filled = df.select(*keep, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_x{i}")
                                for i, c in enumerate(features)])
    bc = spark.sparkContext.broadcast(models)
    keep_fields = [filled.schema[c] for c in keep]
    fields = ([StructField("model_id", LongType(), False)] if with_model_id else []) + keep_fields + [
        StructField("logit", DoubleType(), True)]
    schema = StructType(fields)
    n_feat = len(features)

    def run(batches):
        mods = bc.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = np.column_stack([batch.column(f"_x{i}").to_numpy(zero_copy_only=False)
                                 for i in range(n_feat)]).astype(np.float64)
            for mid, (params, act) in mods.items():
                z = forward_inference(x, params, act)
                cols = ([pa.array(np.full(batch.num_rows, mid, dtype=np.int64))] if with_model_id else [])
                cols += [batch.column(c) for c in keep] + [pa.array(z, type=pa.float64())]
                yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                    ([pa.field("model_id", pa.int64())] if with_model_id else [])
                    + [batch.schema.field(c) for c in keep] + [pa.field("logit", pa.float64())]))

    return filled.mapInArrow(run, schema)


def with_predictions(df: DataFrame, logit: str = "logit") -> DataFrame:
    """Add ``probability`` = sigmoid(logit) and ``predicted`` = probability >= 0.5."""
    p = sigmoid(F.col(logit))
    return df.withColumn("probability", p).withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
