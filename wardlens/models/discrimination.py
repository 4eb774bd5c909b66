"""Exact ROC curves and discrimination metrics for binary classifiers.

Rows with tied scores are aggregated before any shuffle. The distinct scores are then sorted into blocks, which avoids
skew from frequent scores or large groups. Positive-negative pairs are never materialized.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.numeric import is_finite
from wardlens.operators.ordering import running_sum, sorted_blocks

_CONFUSION_MATRIX_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)


def roc_curve(
    scored_df: DataFrame, label_col: str, score_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ROC curve, using every distinct score as an inclusive ``threshold``.

    Returns the ``positives`` and ``negatives`` with exactly that score, the confusion matrix counts, ``recall``,
    ``false_positive_rate`` and ``precision``. A rate is null if its class is absent. Rows without a 0/1 label
    or without a finite score are dropped. Null group keys form their own group.
    """
    valid_df = scored_df.filter(F.col(label_col).isin(0, 1) & is_finite(score_col))
    counts_df = valid_df.groupBy(
        *group_cols, F.col(score_col).cast("double").alias("threshold")
    ).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )
    sums = (
        running_sum(count_col, reverse)
        for reverse in (True, False)
        for count_col in ("positives", "negatives")
    )
    totals_df = (
        sorted_blocks(counts_df, ["threshold"], group_cols)
        .with_running(dict(zip(_CONFUSION_MATRIX_COLUMNS, sums)))
        .rows
    )

    tp, fp, fn, tn = map(F.col, _CONFUSION_MATRIX_COLUMNS)
    counts_below = {
        "false_negatives": fn - F.col("positives"),
        "true_negatives": tn - F.col("negatives"),
    }
    rates = {
        "recall": F.try_divide(tp, tp + fn),
        "false_positive_rate": F.try_divide(fp, fp + tn),
        "precision": tp / (tp + fp),
    }
    return (
        totals_df.withColumns(counts_below)
        .select(*counts_df.columns, *_CONFUSION_MATRIX_COLUMNS)
        .withColumns(rates)
    )


def compute_discrimination_metrics(
    roc_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each group's ``roc_curve`` into total ``positives`` and ``negatives``, plus:

    - ``auc``: the probability that a positive scores higher than a negative, with ties counted as 0.5;
    - ``auc_error``: the standard error of the AUC (DeLong, DeLong and Clarke-Pearson, 1988);
    - ``average_precision``: the precision at each positive's score, averaged over all positives.

    ``auc`` is null unless each class has at least one row, and ``auc_error`` unless each has at least two.
    """
    tp, fp, fn, tn = map(F.col, _CONFUSION_MATRIX_COLUMNS)
    positives = F.col("positives")
    negatives = F.col("negatives")
    pos_placement = F.try_divide(tn + negatives / 2, fp + tn)
    neg_placement = F.try_divide(tp - positives / 2, tp + fn)

    def weighted_mean(value: Column, count: Column) -> Column:
        return F.try_divide(F.sum(value * count), F.sum(count))

    def variance_of_mean(value: Column, count: Column) -> Column:
        # Floating-point rounding can make a zero variance slightly negative.
        return F.try_divide(
            F.abs(weighted_mean(value**2, count) - weighted_mean(value, count) ** 2),
            F.sum(count) - 1,
        )

    return roc_df.groupBy(*group_cols).agg(
        F.zeroifnull(F.sum(positives)).alias("positives"),
        F.zeroifnull(F.sum(negatives)).alias("negatives"),
        weighted_mean(pos_placement, positives).alias("auc"),
        F.sqrt(
            variance_of_mean(pos_placement, positives)
            + variance_of_mean(neg_placement, negatives)
        ).alias("auc_error"),
        weighted_mean(F.col("precision"), positives).alias("average_precision"),
    )
