"""Evaluation of binary classifiers from a predictions table.

Input columns: ``model``, ``label`` (0/1), ``probability``.  All models are
evaluated in one pass by grouping on ``model``.  Curve metrics first collapse
the rows to distinct (model, score) pairs, which also merges tied scores into
one step, then take running totals in descending score order with
``ordering.running_totals`` so no single task has to hold a model's scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.scoring import frequency_score, recency_score
from churnscope.operators.ordering import running_totals


def with_prediction(preds: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Predicted class: 1 when the probability is above the threshold."""
    return preds.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int"))


def confusion_matrix(preds: DataFrame) -> DataFrame:
    """(model, actual, predicted, n), four rows per model, empty cells as 0."""
    p = with_prediction(preds)
    counts = p.groupBy("model", F.col("label").cast("int").alias("actual"),
                       F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    models = p.select("model").distinct()
    cells = models.crossJoin(F.broadcast(
        preds.sparkSession.createDataFrame(
            [(a, b) for a in (0, 1) for b in (0, 1)], "actual int, predicted int")))
    return cells.join(counts, ["model", "actual", "predicted"], "left").select(
        "model", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _counts(preds: DataFrame) -> DataFrame:
    """tp, fp, fn, tn per model."""
    p = with_prediction(preds)
    y, yhat = F.col("label"), F.col("prediction")
    return p.groupBy("model").agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp"),
        F.count_if((y == 0) & (yhat == 1)).alias("fp"),
        F.count_if((y == 1) & (yhat == 0)).alias("fn"),
        F.count_if((y == 0) & (yhat == 0)).alias("tn"))


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def f1_score(preds: DataFrame) -> DataFrame:
    """F1 of the positive (churned) class: 2tp / (2tp + fp + fn), 0 when empty."""
    c = _counts(preds)
    return c.select("model", _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
                    .alias("f1"))


def classification_report(preds: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and
    weighted averages.  A zero denominator gives 0."""
    c = _counts(preds)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))

    def cls(label: str, t: Column, f_pos: Column, f_neg: Column) -> dict:
        prec = _ratio(t, t + f_pos)
        rec = _ratio(t, t + f_neg)
        f1 = _ratio(2 * t, 2 * t + f_pos + f_neg)
        return {"row_label": label, "precision": prec, "recall": rec, "f1": f1, "support": t + f_neg}

    one = cls("1", tp, fp, fn)
    zero = cls("0", tn, fn, fp)
    total = tp + fp + fn + tn
    acc = _ratio(tp + tn, total)

    def row(d: dict) -> Column:
        return F.struct(F.lit(d["row_label"]).alias("row_label"),
                        d["precision"].alias("precision"), d["recall"].alias("recall"),
                        d["f1"].alias("f1"), d["support"].cast("long").alias("support"))

    macro = {"row_label": "macro avg",
             **{m: (zero[m] + one[m]) / 2 for m in ("precision", "recall", "f1")},
             "support": total}
    weighted = {"row_label": "weighted avg",
                **{m: _ratio(zero[m] * zero["support"] + one[m] * one["support"], total)
                   for m in ("precision", "recall", "f1")},
                "support": total}
    accuracy = {"row_label": "accuracy", "precision": acc, "recall": acc, "f1": acc,
                "support": total}
    rows = F.array(*[row(d) for d in (zero, one, accuracy, macro, weighted)])
    return c.select("model", F.inline(rows))


def score_steps(preds: DataFrame) -> DataFrame:
    """One row per (model, distinct score), descending, with the positives and
    negatives at that score and the running totals of both down to it, plus
    each model's totals ``P`` and ``N``."""
    y = F.col("label")
    steps = preds.groupBy("model", "probability").agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    cum = running_totals(
        steps, ["model"], [F.col("probability").desc()],
        {"cum_pos": F.col("pos"), "cum_neg": F.col("neg")})
    totals = steps.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(F.broadcast(totals), "model")


def pr_curve(preds: DataFrame) -> DataFrame:
    """(model, threshold, precision, recall): one point per distinct score,
    over rows scoring at least it, plus the end point (NULL, 1, 0)."""
    s = score_steps(preds)
    points = s.select(
        "model", F.col("probability").alias("threshold"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("P")).alias("recall"))
    ends = preds.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def _curve_sums(preds: DataFrame) -> DataFrame:
    s = score_steps(preds)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    above = (F.col("cum_pos") - F.col("pos")).cast("double")
    return s.groupBy("model").agg(
        F.sum(F.col("pos") * precision).alias("_ap_sum"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_auc_sum"),
        F.first("P").alias("P"), F.first("N").alias("N"))


def average_precision(preds: DataFrame) -> DataFrame:
    """Step-sum area under the precision-recall curve; NULL without positives."""
    c = _curve_sums(preds)
    return c.select("model", F.when(F.col("P") > 0, F.col("_ap_sum") / F.col("P"))
                    .alias("pr_auc"))


def roc_auc(preds: DataFrame) -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting
    half; NULL when a class is absent."""
    c = _curve_sums(preds)
    return c.select("model", F.when((F.col("P") > 0) & (F.col("N") > 0),
                                    F.col("_auc_sum") / (F.col("P") * F.col("N")))
                    .alias("roc_auc"))


def model_comparison(preds: DataFrame, candidates: list[str]) -> DataFrame:
    """pr_auc, roc_auc and f1 per model, and ``is_best`` for the highest pr_auc
    (the earlier candidate wins a tie)."""
    c = _curve_sums(preds)
    f1 = f1_score(preds)
    metrics = c.select(
        "model",
        F.when(F.col("P") > 0, F.col("_ap_sum") / F.col("P")).alias("pr_auc"),
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_auc_sum") / (F.col("P") * F.col("N"))).alias("roc_auc"),
    ).join(f1, "model")
    position = F.create_map(*[x for i, m in enumerate(candidates) for x in (F.lit(m), F.lit(i))])
    ranked = metrics.withColumn("_pos", position[F.col("model")])
    best = ranked.orderBy(F.col("pr_auc").desc_nulls_last(), "_pos").select("model").limit(1)
    best = best.withColumn("_best", F.lit(True))
    return ranked.join(F.broadcast(best), "model", "left").orderBy("_pos").select(
        "model", "pr_auc", "roc_auc", "f1",
        F.coalesce("_best", F.lit(False)).alias("is_best"))


def stand_in_predictions(matrix: DataFrame) -> DataFrame:
    """Predictions of the two fixed scorers for every training-matrix row."""
    base = matrix.select("customer_id", F.col("is_churned").alias("label"),
                         "recency_days", "frequency")
    rec = base.select("customer_id", F.lit("recency_model").alias("model"), "label",
                      recency_score().alias("probability"))
    freq = base.select("customer_id", F.lit("frequency_model").alias("model"), "label",
                       frequency_score().alias("probability"))
    return rec.unionByName(freq)


STAND_IN_MODELS = ["recency_model", "frequency_model"]



def lift_by_decile(scored: DataFrame, p: str = "probability", label: str = "label",
                   key: str = "customer_id", groups: int = 10) -> DataFrame:
    """Gains table: rows ranked by score (highest first, ties by key) and cut
    into ``groups`` equal-count groups; per group the customers, churned,
    churn rate, lift over the overall rate and the cumulative share of all
    churned customers captured so far.

    Ranks come from ``running_totals``; the per-group table has ``groups``
    rows, so its cumulative window is bounded.
    """
    ranked = running_totals(scored.select(key, label, p), [],
                            [F.col(p).desc(), F.col(key)], {"_rank": F.lit(1).cast("long")})
    totals = scored.agg(F.count(F.lit(1)).alias("_n"),
                        F.count_if(F.col(label) == 1).alias("_pos"))
    bucket = (F.floor((F.col("_rank") - 1) * groups / F.col("_n")) + 1).cast("int")
    per = ranked.crossJoin(F.broadcast(totals)).groupBy(bucket.alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label) == 1).alias("churned"),
        F.first("_n").alias("_n"), F.first("_pos").alias("_pos"))
    upto = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.col("churned") / F.col("customers")
    return per.select(
        "decile", "customers", "churned", rate.alias("churn_rate"),
        F.try_divide(rate, F.col("_pos") / F.col("_n")).alias("lift"),
        F.try_divide(F.sum("churned").over(upto).cast("double"), F.col("_pos"))
        .alias("cumulative_capture")).orderBy("decile")
