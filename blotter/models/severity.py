"""Severity classifier trained on analyst verdicts, for names the keywords miss or misclassify."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.severity import severity
from blotter.models.evaluation import build_scorecard
from blotter.models.features import name_ngrams_sql, with_features
from blotter.offences.labels import get_valid_reviews
from blotter.operators.counts import sum_by_group, count_incidents
from blotter.operators.joins import join_lookup
from blotter.sources.scratch import materialize

_NAME_SQL = "coalesce(lower(crime_name1), '') AS name"


def count_verdict_examples(incidents: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count the ``examples`` (review and incident row pairs) per offence name and verdict."""
    name_counts = count_incidents(incidents, "incident_id", F.expr(_NAME_SQL))
    verdict_counts = (
        get_valid_reviews(reviews).groupBy("incident_id", "verdict").count()
    )
    pairs = name_counts.join(verdict_counts, "incident_id").withColumn(
        "examples", F.expr("incidents * count")
    )
    return sum_by_group(pairs, ["name", "verdict"], "examples")


def train_severity(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on offence names, or return ``None`` if there are no examples.

    Each name is weighted by the log of its example count, split proportionally across its
    verdicts, so that the most common offence or a placeholder id cannot dominate training.
    """
    name_total_sql = "sum(examples) OVER (PARTITION BY name)"
    weight = F.expr(f"examples / {name_total_sql} * log1p({name_total_sql})")
    examples = materialize(examples.withColumn("weight", weight))
    if examples.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="verdict", outputCol="label", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(examples)
    regression = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        regParam=0.002,
        standardization=False,
        maxIter=25,
    )
    regression_model = regression.fit(
        with_features(indexer_model.transform(examples), name_ngrams_sql("name"))
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="learned_severity", labels=indexer_model.labels
    )
    return PipelineModel([regression_model, label_converter])


def predict_severity(incidents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return each incident's keyword label, predicted label and prediction ``confidence``."""
    incident_names = incidents.select("record_no", F.expr(_NAME_SQL))
    labels = materialize(_label_names(incident_names.select("name").distinct(), model))
    return join_lookup(incident_names, labels, ["name"]).drop("name")


def score_severity(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Compute the accuracy of the model and of the keyword baseline on ``examples``."""

    def accuracy_sql(prediction_col: str) -> str:
        return f"sum(IF({prediction_col} = verdict, examples, 0)) / sum(examples)"

    labelled = _label_names(examples, model)
    return build_scorecard(
        labelled,
        "accuracy",
        accuracy_sql("learned_severity"),
        accuracy_sql("rule_severity"),
    )


def _label_names(names: DataFrame, model: PipelineModel | None) -> DataFrame:
    rule_labelled = names.withColumn("rule_severity", severity("name"))
    if model is None:
        return rule_labelled.selectExpr(
            "*", "string(NULL) AS learned_severity", "double(NULL) AS confidence"
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    predictions = model.transform(with_features(rule_labelled, name_ngrams_sql("name")))
    return predictions.select(*rule_labelled.columns, "learned_severity", confidence)
