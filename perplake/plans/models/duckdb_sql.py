"""DuckDB SQL for the closed-form models and for the evaluation samples of the other models."""

from perplake.plans.features.duckdb_sql import FEATURE_MATRIX, HOURLY_SETTLEMENTS
from perplake.plans.market.duckdb_sql import HOURLY_BASIS, all_positive_sql

BASIS_HALF_LIFE = f"""
    WITH bases AS MATERIALIZED ({HOURLY_BASIS})
    SELECT *, CASE WHEN slope > 0 AND slope < 1 THEN ln(0.5) / ln(slope) END AS half_life_hours,
           CASE WHEN slope > 0 AND slope < 1 THEN intercept / (1 - slope) END AS long_run_basis
    FROM (
        SELECT a.symbol, count(*) AS n, regr_intercept(b.basis, a.basis) AS intercept,
               regr_slope(b.basis, a.basis) AS slope
        FROM bases a JOIN bases b ON a.symbol = b.symbol AND b.ts = a.ts + 3600000
        GROUP BY a.symbol HAVING n >= 48 AND min(a.basis) < max(a.basis)
    )
"""

WALK_FORWARD_REGRESSION = f"""
    WITH m AS MATERIALIZED (FROM ({FEATURE_MATRIX}) WHERE {all_positive_sql("close")}),
    observations AS MATERIALIZED (
        SELECT epoch_ms(b.ts)::DATE AS day, a.taker_ls_ratio AS t, a.basis_rate AS b,
               ln(b.close / a.close) AS y
        FROM m a JOIN m b ON a.symbol = b.symbol AND b.ts = a.ts + 3600000
        WHERE isfinite(a.taker_ls_ratio) AND isfinite(a.basis_rate)
    ),
    moments AS (
        SELECT d.day, count(*) AS train_rows, avg(t) AS mean_t, avg(b) AS mean_b, avg(y) AS mean_y,
               var_pop(t) AS tt, var_pop(b) AS bb, covar_pop(t, b) AS tb,
               covar_pop(t, y) AS ty, covar_pop(b, y) AS yb
        FROM (SELECT DISTINCT day FROM observations) d JOIN observations o ON o.day < d.day
        GROUP BY d.day
    ),
    fits AS (
        SELECT day, train_rows, (ty * bb - yb * tb) / (tt * bb - tb * tb) AS taker_coef,
               (yb * tt - ty * tb) / (tt * bb - tb * tb) AS basis_coef,
               mean_y - taker_coef * mean_t - basis_coef * mean_b AS intercept
        FROM moments WHERE train_rows >= 200 AND tt * bb - tb * tb > 1e-12 * tt * bb
    )
    SELECT day, train_rows, count(*) AS test_rows, intercept, taker_coef, basis_coef,
           sqrt(avg(pow(y - intercept - taker_coef * t - basis_coef * b, 2))) AS rmse,
           sqrt(avg(y * y)) AS zero_rmse
    FROM fits JOIN observations USING (day) GROUP BY ALL
"""

DIRECTION_SAMPLES = f"""
    WITH m AS MATERIALIZED ({FEATURE_MATRIX})
    SELECT a.symbol, a.ts,
           if({all_positive_sql("a.close", "b.close")}, (b.close > a.close)::INTEGER, NULL) AS outcome
    FROM m a LEFT JOIN m b ON a.symbol = b.symbol AND b.ts = a.ts + 3600000
    WHERE a.ts >= 1709251200000
"""

RANGE_SAMPLES = f"""
    WITH m AS MATERIALIZED (
        SELECT symbol, ts, (high - low) / close AS size FROM ({FEATURE_MATRIX})
        WHERE {all_positive_sql("high", "low", "close")} AND high >= low
    )
    SELECT a.symbol, a.ts, a.size AS current_range, b.size AS next_range
    FROM m a LEFT JOIN m b ON a.symbol = b.symbol AND b.ts = a.ts + 3600000
    WHERE a.ts >= 1709251200000
"""

FUNDING_SAMPLES = f"""
    WITH m AS MATERIALIZED ({FEATURE_MATRIX}),
    s AS MATERIALIZED (
        SELECT symbol, ts, fundingrate AS actual_rate,
               lag(fundingrate) OVER (PARTITION BY symbol ORDER BY ts) AS previous_rate
        FROM ({HOURLY_SETTLEMENTS}) WHERE isfinite(fundingrate)
    )
    SELECT s.* FROM s
    SEMI JOIN m ON m.symbol = s.symbol AND isfinite(basis_rate)
        AND m.ts BETWEEN s.ts - 28800000 AND s.ts - 3600000
    WHERE previous_rate IS NOT NULL AND s.ts >= 1709251200000
"""
