"""Training configurations and saved networks: defaults, checks and loading.

Checks are DataFrame expressions over the config and tensor tables, so any
number of configurations or models is validated in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glycoflow import config as C
from glycoflow.operators.network import params_from_rows

D = C.TRAIN_DEFAULTS

# Networks are broadcast to every task together; refuse them if their tensors exceed this many values in all.
MAX_BROADCAST_VALUES = 20_000_000


def _num_default(col: str, value, cast: str) -> Column:
    c = F.col(col)
    if cast == "double":
        c = F.nanvl(c.cast("double"), F.lit(None).cast("double"))
    return F.coalesce(c.cast(cast), F.lit(value).cast(cast)).alias(col)


def resolve_configs(configs: DataFrame) -> DataFrame:
    """Null fields replaced by the training defaults."""
    return configs.select(
        "config_id",
        F.coalesce(F.col("hidden_dims"), F.array(*[F.lit(h) for h in D["hidden_dims"]])).cast("array<int>")
        .alias("hidden_dims"),
        _num_default("dropout", D["dropout"], "double"),
        F.coalesce(F.col("activation"), F.lit(D["activation"])).alias("activation"),
        _num_default("batch_size", D["batch_size"], "int"),
        _num_default("epochs", D["epochs"], "int"),
        _num_default("learning_rate", D["learning_rate"], "double"),
        _num_default("weight_decay", D["weight_decay"], "double"),
        _num_default("patience", D["patience"], "int"),
        F.coalesce(F.col("optimizer"), F.lit(D["optimizer"])).alias("optimizer"),
        _num_default("rng_init", D["rng_init"], "bigint"),
    )


def validate_configs(configs: DataFrame) -> DataFrame:
    """Resolved configs with ``is_valid`` and the first failed field as ``reason``."""
    r = resolve_configs(configs)
    checks = [
        ("hidden_dims", F.size("hidden_dims") == 3),
        ("activation", F.col("activation").isin(*C.ACTIVATIONS)),
        ("optimizer", F.col("optimizer").isin(*C.OPTIMIZERS)),
        ("batch_size", F.col("batch_size") >= 1),
        ("dropout", F.col("dropout").between(0.0, 1.0)),
    ]
    reason = None
    for name, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return r.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull()).select(
        *r.columns, "is_valid", "reason")


def _expected_tensors(h1: Column, h2: Column, h3: Column, n_in: int = len(C.MODEL_FEATURES)) -> Column:
    def t(name, *dims):
        return F.struct(F.lit(name).alias("tensor_name"),
                        F.array(*[d if isinstance(d, Column) else F.lit(d) for d in dims]).alias("exp_shape"))
    widths = [F.lit(n_in), h1, h2, h3, F.lit(1)]
    items = []
    for k in range(1, 5):
        items.append(t(f"fc{k}.weight", widths[k], widths[k - 1]))
        items.append(t(f"fc{k}.bias", widths[k]))
    for k in range(1, 4):
        for p in ("weight", "bias", "running_mean", "running_var"):
            items.append(t(f"bn{k}.{p}", widths[k]))
    return F.array(*items)


def validate_params(params: DataFrame, configs: DataFrame) -> DataFrame:
    """Per model: tensor count, trainable parameter count, validity and first problem."""
    resolved = resolve_configs(configs).select("config_id", "hidden_dims")
    models = params.groupBy("model_id").agg(F.min("config_id").alias("config_id"),
                                            F.count(F.lit(1)).alias("n_tensors"))
    hd = F.col("hidden_dims")
    expected = (models.join(resolved, "config_id", "left")
                .withColumn("hidden_dims", F.coalesce(hd, F.array(*[F.lit(h) for h in D["hidden_dims"]])))
                .select("model_id", F.inline(_expected_tensors(hd[0], hd[1], hd[2]))))
    actual = params.groupBy("model_id", "tensor_name").agg(
        F.count(F.lit(1)).alias("copies"), F.first("shape").alias("shape"),
        F.first(F.size("vals")).alias("n_vals"))
    prod = F.aggregate(F.col("shape"), F.lit(1).cast("bigint"), lambda acc, x: acc * x)
    joined = expected.join(actual, ["model_id", "tensor_name"], "full_outer")
    wrong = (F.col("exp_shape").isNull() | F.col("copies").isNull() | (F.col("copies") != 1)
             | (F.col("shape") != F.col("exp_shape")) | (F.col("n_vals") != prod))
    trainable = F.col("tensor_name").rlike(r"^(fc\d+\.(weight|bias)|bn\d+\.(weight|bias))$")
    per_model = joined.groupBy("model_id").agg(
        F.min(F.when(wrong, F.col("tensor_name"))).alias("problem"),
        F.sum(F.when(trainable & F.col("copies").isNotNull(), F.col("n_vals"))).alias("n_parameters"))
    return (models.join(per_model, "model_id")
            .select("model_id", "config_id", "n_tensors", F.coalesce("n_parameters", F.lit(0)).cast("bigint")
                    .alias("n_parameters"), F.col("problem").isNull().alias("is_valid"), "problem"))


def load_model(params: DataFrame, configs: DataFrame, model_id: int) -> tuple[dict, str]:
    """Tensors of one checked model and its activation (relu when unset)."""
    check = validate_params(params.where(F.col("model_id") == model_id), configs).first()
    if check is None:
        raise ValueError(f"model {model_id} has no tensors")
    if not check["is_valid"]:
        raise ValueError(f"model {model_id} has a bad tensor: {check['problem']}")
    return _load(params, configs, {model_id: check["config_id"]})[model_id]


def load_valid_models(params: DataFrame, configs: DataFrame) -> dict[int, tuple[dict, str]]:
    """Every model that passes the checks, with its activation."""
    valid = validate_params(params, configs).where("is_valid").select("model_id", "config_id").collect()
    return _load(params, configs, {r["model_id"]: r["config_id"] for r in valid})


def _load(params: DataFrame, configs: DataFrame, wanted: dict[int, int]) -> dict[int, tuple[dict, str]]:
    """Tensors and activations of the wanted models (id to configuration), after a check of their size in all."""
    tensors = params.where(F.col("model_id").isin(list(wanted)))
    size = tensors.agg(F.sum(F.size("vals"))).first()[0] or 0
    if size > MAX_BROADCAST_VALUES:
        raise ValueError(f"models {sorted(wanted)} have {size} values, more than can be broadcast")
    named = configs.where(F.col("config_id").isin(list(wanted.values()))).select("config_id", "activation").collect()
    activations = {r["config_id"]: r["activation"] for r in named}
    rows: dict[int, list] = {m: [] for m in wanted}
    for r in tensors.dropDuplicates(["model_id", "tensor_name"]).collect():
        rows[r["model_id"]].append(r)
    return {m: (params_from_rows(rows[m]), activations.get(config) or D["activation"]) for m, config in wanted.items()}
