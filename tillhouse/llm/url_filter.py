"""Allow or block URLs using manual rules, falling back to logistic regression when no rule matches.

The classifier uses hashed character n-grams of the host and path, so it generalizes from a small
labelled dataset to unseen hosts. Scoring takes a single scan and runs entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.urls import extract_host, extract_path
from tillhouse.operators.frames import create_literal_df
from tillhouse.sources.folders import temporary_folder

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
NUM_FEATURES = 1 << 16
# Maximum number of labelled URLs used for training, sampled by hash.
MAX_EXAMPLES = 200_000


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on a lowercase host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'"
            )

    @classmethod
    def named(cls, verdict: str, name: str) -> Rule:
        """The rule for a name like 'example.com/en/'. A bare host stands for all paths that begin with '/'."""
        host, _, path = name.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFilter:
    model: PipelineModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        reg_param: float = 1e-4,
    ) -> UrlFilter:
        """Train on ``url`` and the boolean label ``blocked``, dropping duplicates and rows with nulls.

        One empty URL per label is always added, so training succeeds even on single-class or empty input.
        """
        spark = labelled_df.sparkSession
        train_df = (
            labelled_df.select("url", "blocked")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("url"), "url", "blocked")
        )
        placeholder_df = create_literal_df(
            spark,
            [{"blocked": False}, {"blocked": True}],
            "url string, blocked boolean",
        )
        stages = [
            HashingTF(
                inputCol="grams",
                outputCol="present",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            Normalizer(inputCol="present", outputCol="features"),
            LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=40, tol=1e-4
            ),
        ]
        with temporary_folder(spark, "examples") as temp_folder:
            train_df = temp_folder.materialize(
                train_df.limit(max_examples).unionByName(placeholder_df)
            )
            label = F.col("blocked").cast("double").alias("label")
            # Save and reload: a freshly fitted model references the session, which is not serializable once it has observed metrics.
            Pipeline(stages=stages).fit(_extract_url_features(train_df, label)).save(
                f"{temp_folder.path}/model"
            )
            return cls.load(spark, f"{temp_folder.path}/model")

    def save(self, path: str) -> None:
        """Save the classifier to a new folder as a Spark ML pipeline."""
        self.model.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlFilter:
        """Load a classifier written by :meth:`save`."""
        return cls(PipelineModel.read().session(spark).load(path))

    def judge(
        self, pages_df: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

        The longest matching rule wins; ties prefer the longer host, then a block rule. If no rule matches, a URL
        is blocked when its probability exceeds ``threshold``. A null or malformed URL is classified with an empty
        host and path. Rows are classified independently, and extra columns are ignored.
        """
        null_decision = F.lit(None).cast("struct<rule: string, verdict: string>")
        rule_decisions = [
            F.when(rule.fits(F.col("host"), F.col("path")), _decision_struct(rule))
            for rule in sorted(
                rules,
                key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
                reverse=True,
            )
        ]
        scored_df = self.model.transform(
            _extract_url_features(pages_df, F.col("page_id"))
        ).withColumns(
            {
                "decided": F.coalesce(*rule_decisions, null_decision),
                "block_probability": vector_to_array(F.col("probability"))[1],
            }
        )
        model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
            ALLOW
        )
        verdict = F.coalesce("decided.verdict", model_verdict).alias("verdict")
        return scored_df.select(
            "page_id", "host", "path", "decided.rule", verdict, "block_probability"
        )


def _decision_struct(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
    )


def _extract_url_features(df: DataFrame, passthrough_col: Column) -> DataFrame:
    parsed_df = df.select(
        passthrough_col,
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    return parsed_df.withColumn(
        "grams", F.concat(_extract_ngrams("host"), _extract_ngrams("path"))
    )


def _extract_ngrams(col_name: str) -> Column:
    """Extract character n-grams prefixed with the column name. A lookahead finds them all in linear time."""
    padded = F.concat(F.lit("^"), F.lower(col_name), F.lit("$"))
    ngrams = F.concat(
        *(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))."))
            for size in NGRAM_SIZES
        )
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(f"{col_name}:"), ngram))
