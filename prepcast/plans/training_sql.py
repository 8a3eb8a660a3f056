"""DuckDB SQL for the baseline backtest, the only ``training`` query that needs no learner."""

from prepcast.plans.inputs_sql import FOLDS_CTE

BASELINE_BACKTEST = f"""
WITH {FOLDS_CTE},
fitting AS (SELECT * FROM folds WHERE role = 'train'),
kitchens AS (SELECT fold, kitchen_id, avg(prep_time_seconds) AS own FROM fitting GROUP BY ALL),
overall AS (SELECT fold, count(*) AS n_train, avg(prep_time_seconds) AS common FROM fitting GROUP BY ALL),
errors AS (
    SELECT fold, n_train, own, prep_time_seconds - coalesce(own, common) AS e
    FROM folds JOIN overall USING (fold) LEFT JOIN kitchens USING (fold, kitchen_id) WHERE role = 'val'
)
SELECT fold, n_train, count(*) AS n_val, count(*) - count(own) AS n_unseen, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM errors GROUP BY fold, n_train
"""
