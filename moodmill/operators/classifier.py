"""A classifier trained on keyword labels that can be saved and later applied to any text."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.keywords import (
    DEFAULT_KEYWORDS,
    Keywords,
    keyword_tokens,
    optional_keyword_label,
)
from moodmill.operators.boosting import (
    DEFAULT_TREE_SETTINGS,
    TreeSettings,
    predict_labels,
    train_gbt,
)
from moodmill.operators.keyword_labels import keyword_examples
from moodmill.sources.scratch import materialize


@dataclass(frozen=True)
class KeywordClassifier:
    """A GBT model, the settings needed to reproduce it, and the keywords to strip from its input text."""

    model: GBTClassificationModel
    settings: TreeSettings
    keywords: Keywords = DEFAULT_KEYWORDS

    @classmethod
    def fit(
        cls,
        tweets: DataFrame,
        settings: TreeSettings = DEFAULT_TREE_SETTINGS,
        keywords: Keywords = DEFAULT_KEYWORDS,
    ) -> "KeywordClassifier":
        """Train on all balanced keyword examples from the tweets, with no holdout set."""
        examples = materialize(
            keyword_examples(tweets, keywords).select("label", "tokens")
        )
        return cls(train_gbt(examples, settings), settings, keywords)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the ``keyword_label`` of each ``text``, if any, and the model's 0/1 ``prediction``. Supports streaming."""
        labelled = df.withColumn(
            "keyword_label", optional_keyword_label("text", self.keywords)
        )
        predictions = predict_labels(
            self.model,
            labelled.withColumn("tokens", keyword_tokens("text", self.keywords)),
        )
        return predictions.withColumn(
            "prediction", F.col("prediction").cast("int")
        ).drop("tokens")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``<path>/trees`` and the settings as JSON to ``<path>/settings``. Fails if either exists."""
        self.model.save(f"{path}/trees")
        settings = asdict(self.settings) | {
            "happy_keyword": self.keywords.happy,
            "sad_keyword": self.keywords.sad,
        }
        spark.range(1, numPartitions=1).select(F.lit(json.dumps(settings))).write.text(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KeywordClassifier":
        """Load a classifier written to ``path`` by `save`."""
        settings = json.loads(spark.read.text(f"{path}/settings").first().value)
        keywords = Keywords(settings.pop("happy_keyword"), settings.pop("sad_keyword"))
        return cls(
            GBTClassificationModel.load(f"{path}/trees"),
            TreeSettings(**settings),
            keywords,
        )
