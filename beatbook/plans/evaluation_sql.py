"""DuckDB reference queries for the exact evaluation jobs."""

from beatbook.plans.shared_sql import count_where

_SCORED_CTE = """
    scored AS (
        SELECT *, (probability > 0.5)::INT::DOUBLE AS prediction FROM holdout_scores WHERE probability IS NOT NULL
    )
"""


def _curve_points_sql(source: str, keys: str, weight: str = "1") -> str:
    """Build a query for the weighted positive and negative counts at or above each threshold, per group."""
    return f"""
        SELECT *, tp / (tp + fp) AS precision_rate, tp / nullif(p, 0) AS recall_rate,
            fp / nullif(n, 0) AS false_positive_rate
        FROM (
            SELECT {keys}, probability AS threshold,
                sum(sum(label * {weight})) OVER down AS tp, sum(sum((1 - label) * {weight})) OVER down AS fp,
                sum(sum(label * {weight})) OVER whole AS p, sum(sum((1 - label) * {weight})) OVER whole AS n
            FROM {source} GROUP BY {keys}, probability
            WINDOW whole AS (PARTITION BY {keys}), down AS (PARTITION BY {keys} ORDER BY probability DESC)
        )
    """


def _auc_sql(source: str, keys: str, weight: str = "1") -> str:
    return f"""
        SELECT {keys}, max(p / (p + n)) AS positive_share,
            CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(roc) END AS auc_roc,
            CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(pr) END AS auc_pr
        FROM (
            SELECT *,
                (false_positive_rate - lag(false_positive_rate, 1, 0) OVER down)
                    * (recall_rate + lag(recall_rate, 1, 0) OVER down) / 2 AS roc,
                (recall_rate - lag(recall_rate, 1, 0) OVER down)
                    * (precision_rate + coalesce(lag(precision_rate) OVER down, precision_rate)) / 2 AS pr
            FROM ({_curve_points_sql(source, keys, weight)})
            WINDOW down AS (PARTITION BY {keys} ORDER BY threshold DESC)
        ) GROUP BY {keys}
    """


def _class_f1_sql(label: int) -> str:
    true_positives = count_where(f"label = {label} AND prediction = {label}")
    errors = count_where("label != prediction")
    return f"coalesce(2 * {true_positives} / nullif(2 * {true_positives} + {errors}, 0), 0) * avg((label = {label})::INT)"


MODEL_METRICS = f"""
    WITH {_SCORED_CTE},
    counts AS (
        SELECT model, count(*) AS row_count, avg((label = prediction)::INT) AS accuracy,
            {_class_f1_sql(0)} + {_class_f1_sql(1)} AS f1
        FROM scored GROUP BY model
    )
    SELECT model, row_count, auc_roc, auc_pr, accuracy, f1,
        auc_pr IS NOT NULL AND row_number() OVER (ORDER BY round(auc_pr, 12) DESC NULLS LAST, model) = 1 AS is_best
    FROM counts JOIN ({_auc_sql("scored", "model")}) USING (model)
"""

CONFUSION_CELLS = f"""
    WITH {_SCORED_CTE},
    cells AS (
        SELECT model, unnest([0, 0, 1, 1])::DOUBLE AS label, unnest([0, 1, 0, 1])::DOUBLE AS prediction
        FROM (SELECT DISTINCT model FROM scored)
    )
    SELECT model, label, prediction, count(id) AS row_count,
        count(id) / nullif(sum(count(id)) OVER (PARTITION BY model, label), 0) AS share_of_label,
        count(id) / nullif(sum(count(id)) OVER (PARTITION BY model, prediction), 0) AS share_of_prediction
    FROM cells LEFT JOIN scored USING (model, label, prediction) GROUP BY model, label, prediction
"""

CURVE_POINTS = f"""
    WITH {_SCORED_CTE}
    SELECT model, threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives, recall_rate,
        false_positive_rate, precision_rate
    FROM ({_curve_points_sql("scored", "model")})
"""

SCENARIO_AUCS = f"""
    WITH {_SCORED_CTE},
    sized AS (
        SELECT *, count(*) OVER (PARTITION BY model, label) AS in_class,
            count(*) OVER (PARTITION BY model, primary_type) AS in_type
        FROM scored
    ),
    weighted AS (
        SELECT model, label, probability, 'observed' AS scenario, 1::DOUBLE AS weight FROM sized
        UNION ALL SELECT model, label, probability, 'optimistic', (0.6 - 0.2 * label) / in_class FROM sized
        UNION ALL SELECT model, label, probability, 'pessimistic', (0.9 - 0.8 * label) / in_class FROM sized
        UNION ALL SELECT model, label, probability, 'shifted', 1 / in_type FROM sized
    )
    SELECT model, scenario, positive_share, auc_pr FROM ({_auc_sql("weighted", "model, scenario", "weight")})
    WHERE auc_pr IS NOT NULL
"""

MIN_COST_THRESHOLDS = f"""
    WITH {_SCORED_CTE},
    candidates AS (
        SELECT model, threshold, tp, fp, p FROM ({_curve_points_sql("scored", "model")})
        UNION ALL SELECT model, NULL, 0, 0, sum(label) FROM scored GROUP BY model
    )
    SELECT model, miss_cost, threshold, tp::BIGINT AS true_positives, fp::BIGINT AS false_positives,
        (p - tp)::BIGINT AS false_negatives, (fp + miss_cost * (p - tp))::BIGINT AS total_cost
    FROM (SELECT *, unnest([1, 3, 10]) AS miss_cost FROM candidates)
    QUALIFY row_number() OVER (PARTITION BY model, miss_cost ORDER BY total_cost, tp + fp) = 1
"""

REVIEW_QUEUES = f"""
    WITH {_SCORED_CTE},
    closest AS (
        SELECT model, district, id, probability, abs(probability - 0.5) AS distance FROM scored
        QUALIFY row_number() OVER (PARTITION BY model, district, id ORDER BY distance, probability) = 1
    )
    SELECT model, district, (row_number() OVER (PARTITION BY model, district ORDER BY distance, id))::INT AS queue_no,
        id, probability, distance
    FROM closest QUALIFY queue_no <= 100
"""

_TRUE_POSITIVES = count_where("label = 1 AND prediction = 1")

SEGMENT_METRICS = f"""
    WITH {_SCORED_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY model, dimension, segment ORDER BY probability)
            + (count(*) OVER (PARTITION BY model, dimension, segment, probability) - 1) / 2 AS middle_rank
        FROM (
            SELECT *, unnest(['year', 'district', 'primary_type']) AS dimension,
                unnest([year::VARCHAR, district::VARCHAR, primary_type]) AS segment
            FROM scored
        )
    )
    SELECT model, dimension, segment, count(*) AS row_count, {count_where("label = 1")} AS positives,
        avg((label = prediction)::INT) AS accuracy,
        {_TRUE_POSITIVES} / nullif(sum(prediction), 0) AS precision_rate,
        {_TRUE_POSITIVES} / nullif(positives, 0) AS recall_rate,
        (sum(label * middle_rank) - positives * (positives + 1) / 2) / nullif(positives * (row_count - positives), 0)
            AS auc_roc
    FROM ranked GROUP BY model, dimension, segment
"""

CALIBRATION_BANDS = f"""
    WITH {_SCORED_CTE}
    SELECT model, least(floor(10 * probability), 9)::INT AS band, count(*) AS row_count,
        {count_where("label = 1")} AS positives,
        avg(probability) AS mean_probability, avg(label) AS observed_rate,
        avg((probability - label) ** 2) AS brier_score
    FROM scored GROUP BY 1, 2
"""

PRIORITY_GAINS = f"""
    WITH {_SCORED_CTE},
    cuts AS (
        SELECT model, top_pct, probability AS threshold, p, n FROM (
            SELECT *, row_number() OVER (PARTITION BY model ORDER BY probability DESC) AS place,
                count(*) OVER (PARTITION BY model) AS n, sum(label) OVER (PARTITION BY model) AS p,
                unnest([1, 5, 10, 20, 50]) AS top_pct
            FROM scored
        ) WHERE place = (top_pct * n + 99) // 100
    )
    SELECT model, top_pct, threshold, count(*) AS flagged, sum(label)::BIGINT AS arrests, avg(label) AS precision_rate,
        sum(label) / nullif(p, 0) AS recall_rate, avg(label) / nullif(p / n, 0) AS lift
    FROM cuts JOIN scored USING (model) WHERE probability >= threshold GROUP BY model, top_pct, threshold, p, n
"""
