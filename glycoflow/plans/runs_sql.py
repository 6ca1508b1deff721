"""Reference SQL (DuckDB dialect) for the training-run log queries."""

_LATEST = """
latest AS (SELECT run_id, metric_key, step, arg_max(metric_value, (logged_at, metric_value)) AS metric_value,
                  min(config_id) AS config_id
           FROM run_metrics GROUP BY run_id, metric_key, step)"""

_LATEST_TEST = """
latest_t AS (SELECT run_id, metric_key, arg_max(metric_value, (logged_at, metric_value)) AS metric_value,
                    min(config_id) AS config_id
             FROM run_metrics WHERE metric_key IN ('roc_auc', 'accuracy', 'f1_score', 'test_loss')
             GROUP BY run_id, metric_key),
runs AS (SELECT run_id, min(config_id) AS config_id,
                max(metric_value) FILTER (WHERE metric_key = 'roc_auc') AS roc_auc,
                max(metric_value) FILTER (WHERE metric_key = 'accuracy') AS accuracy,
                max(metric_value) FILTER (WHERE metric_key = 'f1_score') AS f1_score,
                max(metric_value) FILTER (WHERE metric_key = 'test_loss') AS test_loss
         FROM latest_t GROUP BY run_id),
counting AS (SELECT * FROM runs WHERE roc_auc IS NOT NULL AND NOT isnan(roc_auc))"""

EARLY_STOPPING_SQL = f"""
WITH {_LATEST},
v AS (SELECT l.*, coalesce(c.patience, 10) AS patience FROM latest l LEFT JOIN run_configs c USING (config_id)
      WHERE metric_key = 'val_loss'),
a AS (SELECT *, row_number() OVER w - 1 AS pos,
             min(CASE WHEN NOT isnan(metric_value) THEN metric_value END)
               OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM v WINDOW w AS (PARTITION BY run_id ORDER BY step)),
b AS (SELECT *, NOT isnan(metric_value) AND (prev_best IS NULL OR metric_value < prev_best) AS is_best FROM a),
c AS (SELECT *, max(CASE WHEN is_best THEN pos END) OVER (PARTITION BY run_id ORDER BY step
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_best FROM b),
d AS (SELECT *, CASE WHEN last_best IS NULL THEN pos + 1 ELSE pos - last_best END AS counter FROM c),
e AS (SELECT *, min(CASE WHEN counter >= patience THEN pos END) OVER (PARTITION BY run_id) AS stop_pos FROM d),
f AS (SELECT * FROM e WHERE stop_pos IS NULL OR pos <= stop_pos)
SELECT run_id, min(config_id) AS config_id, max(step) FILTER (WHERE is_best) AS best_step,
       arg_max(metric_value, step) FILTER (WHERE is_best) AS best_val_loss, max(step) AS stop_step,
       bool_or(stop_pos IS NOT NULL) AS stopped_early
FROM f GROUP BY run_id
"""

LOSS_HISTORY_SQL = f"""
WITH {_LATEST},
wide AS (SELECT run_id, step, max(metric_value) FILTER (WHERE metric_key = 'train_loss') AS train_loss,
                max(metric_value) FILTER (WHERE metric_key = 'val_loss') AS val_loss
         FROM latest WHERE metric_key IN ('train_loss', 'val_loss') GROUP BY run_id, step),
a AS (SELECT *, min(CASE WHEN NOT isnan(val_loss) THEN val_loss END) OVER (PARTITION BY run_id ORDER BY step
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best FROM wide)
SELECT run_id, step, train_loss, val_loss,
       coalesce(NOT isnan(val_loss) AND (prev_best IS NULL OR val_loss < prev_best), false) AS is_best FROM a
"""

BEST_RUN_PER_CONFIG_SQL = f"""
WITH {_LATEST_TEST.strip()}
SELECT k.config_id, rc.run_name, k.run_id, k.roc_auc, k.accuracy, k.f1_score, k.n_runs FROM (
  SELECT config_id, arg_max(run_id, (roc_auc, -run_id)) AS run_id, max(roc_auc) AS roc_auc,
         arg_max(accuracy, (roc_auc, -run_id)) AS accuracy, arg_max(f1_score, (roc_auc, -run_id)) AS f1_score,
         count(*) AS n_runs FROM counting GROUP BY config_id) k
LEFT JOIN run_configs rc USING (config_id)
"""

RUN_LEADERBOARD_SQL = f"""
WITH {_LATEST_TEST.strip()}
SELECT row_number() OVER (ORDER BY roc_auc DESC, run_id)::INT AS rank, run_id, config_id, rc.run_name, roc_auc, test_loss
FROM counting LEFT JOIN run_configs rc USING (config_id)
ORDER BY roc_auc DESC, run_id LIMIT 10
"""

CONFIG_METRIC_SUMMARY_SQL = f"""
WITH {_LATEST},
per_run AS (SELECT run_id, min(config_id) AS config_id,
                   max(metric_value) FILTER (WHERE metric_key = 'roc_auc') AS roc_auc,
                   max(metric_value) FILTER (WHERE metric_key = 'test_loss') AS test_loss,
                   bool_or(metric_key = 'roc_auc') AS has_auc,
                   max(step) FILTER (WHERE metric_key = 'val_loss') AS last_val_step
            FROM latest GROUP BY run_id),
r AS (SELECT *, CASE WHEN isnan(roc_auc) THEN NULL ELSE roc_auc END AS auc,
             CASE WHEN isnan(test_loss) THEN NULL ELSE test_loss END AS loss FROM per_run WHERE has_auc)
SELECT config_id, count(*) AS n_runs, avg(auc) AS mean_roc_auc,
       CASE WHEN count(auc) >= 2 THEN stddev_samp(auc) END AS std_roc_auc, avg(loss) AS mean_test_loss,
       avg(last_val_step + 1) AS mean_epochs
FROM r GROUP BY config_id
"""
