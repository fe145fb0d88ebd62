"""Next-day inverter flag prediction, so that maintenance crews can be dispatched early."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from heliofleet.functions import solar
from heliofleet.functions.columns import alias_exprs
from heliofleet.operators.model import INVERTER_DAY
from heliofleet.operators.trends import INVERTER_DAY_WINDOW
from heliofleet.scaling.checkpoints import checkpoint_with_stats
from heliofleet.settings import DEFAULTS, Settings

# Half-life of the sample weights. Older samples count less because fault rates drift with season and soiling.
HALF_LIFE_DAYS = 7


def predict_next_day_flags(
    daily: DataFrame, settings: Settings = DEFAULTS, test_days: int = 5
) -> DataFrame:
    """Return the next-day flag ``risk`` and actual outcome for inverter-days with a ratio in the last ``test_days``.

    Uses logistic regression on each inverter's current and recent performance. To avoid data leakage, it trains only
    on labels known by the end of the first test day, and no feature uses future data.
    """
    last_day = daily.selectExpr("max(day)").scalar()
    is_training = f"age >= {test_days} AND flagged_next_day IS NOT NULL"
    examples = checkpoint_with_stats(
        _build_examples(daily, settings).withColumn("age", datediff(last_day, "day")),
        n_training=f"count_if({is_training})",
        n_flagged=f"count_if({is_training} AND flagged_next_day)",
    )
    n_training = examples.figures["n_training"]
    n_flagged = examples.figures["n_flagged"]
    if 0 < n_flagged < n_training:
        risk_expr = _fit_risk_model(examples.rows.filter(is_training))
    else:
        risk_expr = f"{(n_flagged + 1) / (n_training + 2)}D"
    return examples.rows.filter(f"age < {test_days}").selectExpr(
        *INVERTER_DAY, "flagged_next_day", f"{risk_expr} AS risk"
    )


def evaluate_ranking(predictions: DataFrame) -> DataFrame:
    """Compute the ROC AUC, mean predicted risk and observed flag rate for predictions with a known outcome."""
    labelled_df = predictions.filter("flagged_next_day IS NOT NULL").selectExpr(
        "risk", "double(flagged_next_day) AS label"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        labelled_df
    )
    return labelled_df.selectExpr(
        "count(*) AS n_outcomes",
        f"if(min(label) < max(label), double('{auc}'), NULL) AS auc",
        "avg(risk) AS mean_risk",
        "avg(label) AS flagged_share",
    )


def _fit_risk_model(train_df: DataFrame) -> str:
    """Fit the model and return it as a SQL expression over ``features``, so that scoring is plain column arithmetic."""
    labelled_df = train_df.select(
        array_to_vector("features").alias("features"),
        *alias_exprs(
            label="double(flagged_next_day)",
            weight=f"greatest(pow(0.5D, age / {HALF_LIFE_DAYS}), 1e-9)",
        ),
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        labelled_df
    )
    terms = [
        f"{coefficient}D * features[{i}]"
        for i, coefficient in enumerate(model.coefficients.toArray())
    ]
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def _build_examples(daily: DataFrame, settings: Settings) -> DataFrame:
    def rolling_mean(column: str, days: int) -> str:
        return f"avg(double({column})) OVER ({INVERTER_DAY_WINDOW} RANGE {days - 1} PRECEDING)"

    features = [
        "double(flagged)",
        "double(flagged AND NOT downtime)",
        "shortfall",
        "plant_shortfall",
        "log1p(hours_down)",
        rolling_mean("flagged", 3),
        rolling_mean("flagged", 14),
        rolling_mean("downtime", 14),
        rolling_mean("shortfall", 7),
        f"min(shortfall) OVER ({INVERTER_DAY_WINDOW} RANGE 2 PRECEDING)",
    ]
    return (
        daily.filter("performance_ratio IS NOT NULL")
        .selectExpr(
            "*",
            f"{solar.is_flagged('performance_ratio', settings)} AS flagged",
            f"{solar.is_downtime_day(settings)} AS downtime",
            "1 - least(greatest(performance_ratio, 0), 1) AS shortfall",
            "1 - least(greatest(plant_avg_ratio, 0), 1) AS plant_shortfall",
        )
        .selectExpr(
            *INVERTER_DAY,
            f"array({', '.join(features)}) AS features",
            f"if(lead(day) OVER ({INVERTER_DAY_WINDOW}) = day + 1, lead(flagged) OVER ({INVERTER_DAY_WINDOW}), NULL) AS flagged_next_day",
        )
    )
