"""Classify requests by tool family with a naive Bayes model over their terms, trained in one pass."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from toolcrib.functions.text import string_array, terms

LABEL = "expected_tool_family"
NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.05


def _with_terms(lines: DataFrame) -> DataFrame:
    """Add ``terms``: words without digits, their skeletons (to match abbreviations) and requested attribute names."""
    word_terms = F.filter(terms("line_text"), lambda word: ~word.rlike("[0-9]"))
    return lines.withColumn(
        "terms",
        F.concat(
            word_terms,
            F.expr("coalesce(array_compact(wanted_attributes.name), array())"),
        ),
    )


def get_labelled_lines(lines: DataFrame, split: str) -> DataFrame:
    """Return the labelled lines in ``split`` (``train`` or ``test``)."""
    return lines.filter((F.col("golden_set") == split) & F.col(LABEL).isNotNull())


def fit(lines: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the labelled training lines, or return None if there are none."""
    train_df = get_labelled_lines(lines, "train")
    if train_df.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(_with_terms(train_df))


def predict(model: PipelineModel | None, lines: DataFrame) -> DataFrame:
    """Return each line's most probable tool family and its probability. Both are null if ``model`` is None."""
    if model is None:
        return lines.selectExpr(
            "line_id",
            "CAST(NULL AS STRING) AS predicted_tool_family",
            "CAST(NULL AS DOUBLE) AS confidence",
        )
    return model.transform(_with_terms(lines).select("line_id", "terms")).select(
        "line_id",
        F.get(
            string_array(model.stages[0].labels), F.col("prediction").cast("int")
        ).alias("predicted_tool_family"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def held_out_accuracy(lines: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled test lines and the prediction accuracy on them."""
    return (
        get_labelled_lines(lines, "test")
        .join(predictions, "line_id")
        .selectExpr(
            "count(*) AS test_line_count",
            f"avg(IF(predicted_tool_family = {LABEL}, 1D, 0D)) AS accuracy",
        )
    )
