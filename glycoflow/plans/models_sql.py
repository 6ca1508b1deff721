"""Reference SQL (DuckDB dialect) for the saved-network queries.

The network's forward pass is written with list lambdas: each layer maps
the previous layer's list through row slices of the weight matrix. The
prepared rows come from the survey reference SQL.
"""

from glycoflow import config as C
from glycoflow.plans.survey_sql import ALL_CTES

MODEL = 9001


def _weights_cte(model: int) -> str:
    cols = []
    for k in range(1, 5):
        cols.append(f"max(vals) FILTER (WHERE tensor_name = 'fc{k}.weight') AS w{k}")
        cols.append(f"max(vals) FILTER (WHERE tensor_name = 'fc{k}.bias') AS b{k}")
        cols.append(f"max(shape[2]) FILTER (WHERE tensor_name = 'fc{k}.weight') AS n{k}")
        cols.append(f"max(shape[1]) FILTER (WHERE tensor_name = 'fc{k}.weight') AS o{k}")
    for k in range(1, 4):
        for short, p in (("g", "weight"), ("c", "bias"), ("m", "running_mean"), ("v", "running_var")):
            cols.append(f"max(vals) FILTER (WHERE tensor_name = 'bn{k}.{p}') AS {short}{k}")
    act = ("coalesce((SELECT activation FROM run_configs WHERE config_id = "
           f"(SELECT min(config_id) FROM model_params WHERE model_id = {model})), 'relu') AS act")
    return f"weights AS (SELECT {', '.join(cols)}, {act} FROM model_params WHERE model_id = {model})"


def _act(z: str) -> str:
    return (f"CASE act WHEN 'relu' THEN greatest({z}, 0.0) WHEN 'leaky_relu' THEN CASE WHEN {z} > 0 THEN {z} "
            f"ELSE 0.01 * {z} END WHEN 'elu' THEN CASE WHEN {z} > 0 THEN {z} ELSE exp({z}) - 1 END "
            f"ELSE tanh({z}) END")


def _layer(k: int, h: str) -> str:
    lin = f"list_dot_product(list_slice(w{k}, j * n{k} + 1, (j + 1) * n{k}), {h}) + b{k}[j + 1]"
    if k == 4:
        return lin.replace("j", "0")
    bn = f"g{k}[j + 1] * (({lin}) - m{k}[j + 1]) / sqrt(v{k}[j + 1] + 1e-5) + c{k}[j + 1]"
    return f"list_transform(range(o{k}), lambda j: {_act('(' + bn + ')')})"


_FEATURES = ", ".join(f"coalesce({c}::DOUBLE, 0.0)" for c in C.MODEL_FEATURES)

SCORED_CTES = (
    f"{ALL_CTES},\n{_weights_cte(MODEL)},\n"
    f"inputs AS (SELECT record_id, loaded_at, is_diabetic, [{_FEATURES}] AS x FROM prepared_keyed),\n"
    f"l1 AS (SELECT i.*, {_layer(1, 'x')} AS h FROM inputs i, weights),\n"
    f"l2 AS (SELECT l1.* REPLACE ({_layer(2, 'h')} AS h) FROM l1, weights),\n"
    f"l3 AS (SELECT l2.* REPLACE ({_layer(3, 'h')} AS h) FROM l2, weights),\n"
    f"scored AS (SELECT record_id, loaded_at, is_diabetic, {_layer(4, 'h')} AS logit FROM l3, weights),\n"
    "lab AS (SELECT *, coalesce(is_diabetic, 0)::DOUBLE AS y, 1 / (1 + exp(-logit)) AS probability, "
    "greatest(logit, 0) - logit * coalesce(is_diabetic, 0) + ln(1 + exp(-abs(logit))) AS loss FROM scored),\n"
    "pred AS (SELECT *, CASE WHEN probability >= 0.5 THEN 1 ELSE 0 END AS predicted FROM lab),\n"
    "cm AS (SELECT count(*) FILTER (WHERE predicted = 1 AND y = 1) AS tp, "
    "count(*) FILTER (WHERE predicted = 1 AND y = 0) AS fp, count(*) FILTER (WHERE predicted = 0 AND y = 1) AS fn, "
    "count(*) FILTER (WHERE predicted = 0 AND y = 0) AS tn FROM pred),\n"
    "byscore AS (SELECT logit, sum(y) AS pos, sum(1 - y) AS neg FROM lab GROUP BY logit),\n"
    "auc AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) "
    "END AS roc_auc FROM (SELECT *, coalesce(sum(neg) OVER (ORDER BY logit ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND 1 PRECEDING), 0) AS below FROM byscore))"
)

# The prepared CTE keyed with loaded_at for ordered batches.
SCORED_CTES = SCORED_CTES.replace(
    "prepared AS (SELECT record_id, ", "prepared_keyed AS (SELECT record_id, loaded_at, ")

_RATES = ("CASE WHEN tp + fp + fn + tn = 0 THEN 0 ELSE (tp + tn)::DOUBLE / (tp + fp + fn + tn) END AS accuracy, "
          "CASE WHEN tp + fp = 0 THEN 0 ELSE tp::DOUBLE / (tp + fp) END AS precision, "
          "CASE WHEN tp + fn = 0 THEN 0 ELSE tp::DOUBLE / (tp + fn) END AS recall, "
          "CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1_score")

SCORE_WITH_SAVED_MODEL_SQL = (
    f"WITH {SCORED_CTES}\nSELECT record_id, logit, probability, predicted, is_diabetic FROM pred")
LOG_LOSS_SQL = f"WITH {SCORED_CTES}\nSELECT count(*) AS n_rows, avg(loss) AS log_loss FROM lab"
BATCH_MEAN_LOG_LOSS_SQL = (
    f"WITH {SCORED_CTES}\nSELECT count(*) AS n_batches, avg(m) AS batch_mean_loss FROM ("
    "SELECT b, avg(loss) AS m FROM (SELECT loss, (row_number() OVER (ORDER BY record_id, loaded_at) - 1) // 64 AS b "
    "FROM lab) GROUP BY b)")
CONFUSION_COUNTS_SQL = f"WITH {SCORED_CTES}\nSELECT tp, fp, fn, tn FROM cm"
ACCURACY_SQL = f"WITH {SCORED_CTES}\nSELECT accuracy FROM (SELECT {_RATES} FROM cm)"
PRECISION_SQL = f"WITH {SCORED_CTES}\nSELECT precision FROM (SELECT {_RATES} FROM cm)"
RECALL_SQL = f"WITH {SCORED_CTES}\nSELECT recall FROM (SELECT {_RATES} FROM cm)"
F1_SCORE_SQL = f"WITH {SCORED_CTES}\nSELECT f1_score FROM (SELECT {_RATES} FROM cm)"
ROC_AUC_SQL = f"WITH {SCORED_CTES}\nSELECT roc_auc FROM auc"
EVALUATE_SQL = (
    f"WITH {SCORED_CTES}\nSELECT (SELECT avg(loss) FROM lab) AS test_loss, r.*, (SELECT roc_auc FROM auc) AS roc_auc "
    f"FROM (SELECT {_RATES} FROM cm) r")

VALIDATE_RUN_CONFIGS_SQL = """
WITH r AS (
  SELECT config_id, coalesce(hidden_dims, [64, 32, 16])::INT[] AS hidden_dims,
         coalesce(CASE WHEN isnan(dropout) THEN NULL ELSE dropout END, 0.2)::DOUBLE AS dropout,
         coalesce(activation, 'relu') AS activation, coalesce(batch_size, 64)::INT AS batch_size,
         coalesce(epochs, 100)::INT AS epochs,
         coalesce(CASE WHEN isnan(learning_rate) THEN NULL ELSE learning_rate END, 0.001)::DOUBLE AS learning_rate,
         coalesce(CASE WHEN isnan(weight_decay) THEN NULL ELSE weight_decay END, 1e-5)::DOUBLE AS weight_decay,
         coalesce(patience, 10)::INT AS patience, coalesce(optimizer, 'adam') AS optimizer,
         coalesce(rng_init, 42)::BIGINT AS rng_init
  FROM run_configs)
SELECT * EXCLUDE (reason), reason IS NULL AS is_valid, reason FROM (
  SELECT *, CASE WHEN len(hidden_dims) <> 3 THEN 'hidden_dims'
                 WHEN activation NOT IN ('relu', 'leaky_relu', 'elu', 'tanh') THEN 'activation'
                 WHEN optimizer NOT IN ('adam', 'sgd', 'rmsprop') THEN 'optimizer'
                 WHEN batch_size < 1 THEN 'batch_size'
                 WHEN NOT (dropout BETWEEN 0 AND 1) THEN 'dropout' END AS reason FROM r)
"""

VALIDATE_MODEL_PARAMS_SQL = """
WITH models AS (SELECT model_id, min(config_id) AS config_id, count(*) AS n_tensors FROM model_params GROUP BY model_id),
dims AS (SELECT m.*, coalesce(c.hidden_dims, [64, 32, 16]) AS hd FROM models m LEFT JOIN run_configs c USING (config_id)),
expected AS (
  SELECT model_id, unnest([
    {'t': 'fc1.weight', 's': [hd[1], 12]}, {'t': 'fc1.bias', 's': [hd[1]]},
    {'t': 'fc2.weight', 's': [hd[2], hd[1]]}, {'t': 'fc2.bias', 's': [hd[2]]},
    {'t': 'fc3.weight', 's': [hd[3], hd[2]]}, {'t': 'fc3.bias', 's': [hd[3]]},
    {'t': 'fc4.weight', 's': [1, hd[3]]}, {'t': 'fc4.bias', 's': [1]},
    {'t': 'bn1.weight', 's': [hd[1]]}, {'t': 'bn1.bias', 's': [hd[1]]},
    {'t': 'bn1.running_mean', 's': [hd[1]]}, {'t': 'bn1.running_var', 's': [hd[1]]},
    {'t': 'bn2.weight', 's': [hd[2]]}, {'t': 'bn2.bias', 's': [hd[2]]},
    {'t': 'bn2.running_mean', 's': [hd[2]]}, {'t': 'bn2.running_var', 's': [hd[2]]},
    {'t': 'bn3.weight', 's': [hd[3]]}, {'t': 'bn3.bias', 's': [hd[3]]},
    {'t': 'bn3.running_mean', 's': [hd[3]]}, {'t': 'bn3.running_var', 's': [hd[3]]}]) AS e FROM dims),
exp2 AS (SELECT model_id, e.t AS tensor_name, e.s::INT[] AS exp_shape FROM expected),
actual AS (SELECT model_id, tensor_name, count(*) AS copies, min(shape) AS shape, min(len(vals)) AS n_vals
           FROM model_params GROUP BY model_id, tensor_name),
j AS (SELECT coalesce(e.model_id, a.model_id) AS model_id, coalesce(e.tensor_name, a.tensor_name) AS tensor_name,
             e.exp_shape, a.copies, a.shape, a.n_vals FROM exp2 e FULL OUTER JOIN actual a
             ON e.model_id = a.model_id AND e.tensor_name = a.tensor_name),
w AS (SELECT *, (exp_shape IS NULL OR copies IS NULL OR copies <> 1 OR shape <> exp_shape
                 OR n_vals <> list_product(shape)) AS wrong FROM j),
per AS (SELECT model_id, min(tensor_name) FILTER (WHERE wrong) AS problem,
               coalesce(sum(n_vals) FILTER (WHERE copies IS NOT NULL AND regexp_matches(tensor_name,
               '^(fc[0-9]+\\.(weight|bias)|bn[0-9]+\\.(weight|bias))$')), 0)::BIGINT AS n_parameters
        FROM w GROUP BY model_id)
SELECT m.model_id, m.config_id, m.n_tensors, p.n_parameters, p.problem IS NULL AS is_valid, p.problem
FROM models m JOIN per p USING (model_id)
"""
