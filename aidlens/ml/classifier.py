"""Multi-label topic classification of raw text as a ``pyspark.ml`` pipeline stage."""

import math
import pickle
from collections.abc import Callable, Mapping, Sequence
from enum import StrEnum

from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    map_from_arrays,
    monotonically_increasing_id,
    rint,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.udf import UserDefinedFunction

from aidlens.functions.labels import label_array, labels_meeting_thresholds
from aidlens.ml.features import BRANCHES, DOC, Features, explode_entries
from aidlens.ml.forest import Forests, ForestSettings, fit_forests
from aidlens.ml.linear import ClassSums, LinearModels, fit_centroids, fit_naive_bayes
from aidlens.ml.logistic import fit_logistic
from aidlens.operators.lemmas import Lemmatizer, Tokenizer
from aidlens.operators.partitioning import with_duplicate_index, with_row_key
from aidlens.schemas import NOUN_LEMMAS
from aidlens.session import run_concurrently
from aidlens.sources.store import StoredFolder
from aidlens.workspace import materialize, scratch_scope

# A label is predicted when its probability reaches its threshold; by default it must exceed 0.5.
MAJORITY_THRESHOLD = math.nextafter(0.5, 1)
PROBABILITY_DECIMALS = 4

_SCORE_COLUMNS = ("probabilities", "predicted")

type OwnTokenizer = Callable[[Column], Column]


class Learner(StrEnum):
    """The algorithm used to train each label's binary classifier."""

    RANDOM_FOREST = "random forest"
    NAIVE_BAYES = "naive Bayes"
    BALANCED_NAIVE_BAYES = "naive Bayes, classes balanced"
    NEAREST_CENTROID = "nearest centroid"
    LOGISTIC_REGRESSION = "logistic regression"


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _TopicStage(Params):
    """Params and preprocessing shared by the estimator and its model, keeping training and inference consistent."""

    textCol = _param(
        "textCol", "column of raw text; null counts as empty", TypeConverters.toString
    )
    tokenizer = _param(
        "tokenizer", "'normalized' or 'keep_punctuation'", TypeConverters.toString
    )
    ngramMax = _param(
        "ngramMax", "longest run of tokens that counts as a term", TypeConverters.toInt
    )
    branches = _param(
        "branches",
        f"features to use, of {', '.join(BRANCHES)}",
        TypeConverters.toListString,
    )
    learner = _param(
        "learner", f"one of: {'; '.join(Learner)}", TypeConverters.toString
    )
    numTrees = _param("numTrees", "trees per label", TypeConverters.toInt)
    maxDepth = _param(
        "maxDepth", "most splits from a root to a leaf", TypeConverters.toInt
    )
    testsPerNode = _param(
        "testsPerNode", "most tests that a split applies in turn", TypeConverters.toInt
    )
    minSplit = _param(
        "minSplit",
        "fewest sampled rows that a node needs to split",
        TypeConverters.toInt,
    )
    featureShare = _param(
        "featureShare",
        "share of the common features that a node tries",
        TypeConverters.toFloat,
    )
    numCuts = _param("numCuts", "cut points per feature", TypeConverters.toInt)
    seed = _param("seed", "seed of every random choice", TypeConverters.toInt)

    def __init__(
        self,
        labels: Sequence[str],
        lemmatizer: Lemmatizer,
        own_tokenizer: OwnTokenizer | None,
    ):
        super().__init__()
        self.labels = list(labels)
        self.lemmatizer = lemmatizer
        self.own_tokenizer = own_tokenizer
        forest_defaults = ForestSettings()
        self._setDefault(
            textCol="message",
            tokenizer=Tokenizer.NORMALIZED.value,
            ngramMax=2,
            branches=["text"],
            learner=Learner.RANDOM_FOREST.value,
            numTrees=forest_defaults.trees,
            maxDepth=forest_defaults.max_depth,
            testsPerNode=forest_defaults.tests_per_node,
            minSplit=forest_defaults.min_split,
            featureShare=forest_defaults.feature_share,
            numCuts=forest_defaults.cuts,
            seed=forest_defaults.seed,
        )

    def forest_settings(self) -> ForestSettings:
        params = (
            "numTrees",
            "maxDepth",
            "testsPerNode",
            "minSplit",
            "featureShare",
            "numCuts",
            "seed",
        )
        return ForestSettings(*map(self.getOrDefault, params))

    def grows_forests(self) -> bool:
        return self.getOrDefault(self.learner) == Learner.RANDOM_FOREST

    def tokenize(self, df: DataFrame) -> DataFrame:
        """Tokenize the text column into a new ``tokens`` column."""
        text_df = df.withColumn("_text", col(self.getOrDefault(self.textCol)))
        tokenizer = self.own_tokenizer or Tokenizer(self.getOrDefault(self.tokenizer))
        return self.lemmatizer.tokenize(text_df, "_text", tokenizer)


class TopicClassifier(_TopicStage, Estimator):
    """Tokenizes and lemmatizes text, computes TF-IDF for all terms, and fits an independent classifier per label.

    Training rows need a text column and ``topics``, the array of true labels. ``own_tokenizer`` overrides
    the built-in tokenizers with any function or UDF that maps a text column to a column of token arrays.
    """

    def __init__(
        self,
        labels: Sequence[str],
        lemmatizer: Lemmatizer,
        own_tokenizer: OwnTokenizer | None = None,
        **params,
    ):
        super().__init__(labels, lemmatizer, own_tokenizer)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "TopicModel":
        return self.fit_documents(self.documents(dataset))

    def documents(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Materialize keyed documents with ``tokens``, ``topics``, ``genre`` (if present) and ``extra_cols``.

        Keys are content hashes, so key-based sampling is independent of row order and partitioning.
        """
        tokenized_df = self.tokenize(df).select(
            "tokens", "topics", *{"genre"} & set(df.columns), *extra_cols
        )
        indexed_df = with_duplicate_index(tokenized_df, "_copy")
        return materialize(
            indexed_df.select(
                *tokenized_df.columns, xxhash64(to_json(struct("*"))).alias(DOC)
            )
        )

    def fit_features(self, documents: DataFrame) -> Features:
        return Features.fit(
            documents,
            self.getOrDefault(self.branches),
            self.getOrDefault(self.ngramMax),
        )

    def fit_documents(self, documents: DataFrame) -> "TopicModel":
        """Fit on the output of :meth:`documents`, so multiple fits can reuse the tokenization."""
        features = self.fit_features(documents)
        if not self.grows_forests():
            return self.fit_entries(
                documents, features, materialize(features.entries(documents, own=True))
            )
        with scratch_scope(documents.sparkSession):
            vectorized_df = features.gathered(documents, "topics")
            forests = fit_forests(
                vectorized_df,
                explode_entries(vectorized_df),
                self.labels,
                self.forest_settings(),
            )
        return self._model(documents, features, forests)

    def fit_entries(
        self,
        documents: DataFrame,
        features: Features,
        entries: DataFrame,
        class_sums: ClassSums | None = None,
    ) -> "TopicModel":
        """Fit on precomputed entries, reusable across learners. All learners except forests need them materialized."""
        fit_args = (documents, entries, self.labels)
        match learner := Learner(self.getOrDefault(self.learner)):
            case Learner.RANDOM_FOREST:
                fitted = fit_forests(*fit_args, self.forest_settings())
            case Learner.NAIVE_BAYES | Learner.BALANCED_NAIVE_BAYES:
                fitted = fit_naive_bayes(
                    *fit_args,
                    balanced=learner == Learner.BALANCED_NAIVE_BAYES,
                    summed=class_sums,
                )
            case Learner.NEAREST_CENTROID:
                fitted = fit_centroids(*fit_args, summed=class_sums)
            case Learner.LOGISTIC_REGRESSION:
                fitted = fit_logistic(*fit_args)
        return self._model(documents, features, fitted)

    def _model(
        self, documents: DataFrame, features: Features, fitted: Forests | LinearModels
    ) -> "TopicModel":
        model = TopicModel(
            self.labels,
            self.lemmatizer,
            self.own_tokenizer,
            features,
            fitted,
            documents.count(),
        )
        return self._copyValues(model)


class TopicModel(_TopicStage, Model, MLReadable, MLWritable):
    """Adds ``probabilities``, a map from label to probability, and ``predicted``, the array of predicted labels.

    Scoring joins the input to the vocabulary, so streams must be scored per micro-batch with ``foreachBatch``.
    """

    def __init__(
        self,
        labels: Sequence[str],
        lemmatizer: Lemmatizer,
        own_tokenizer: OwnTokenizer | None,
        features: Features,
        fitted: Forests | LinearModels,
        training_rows: int,
    ):
        super().__init__(labels, lemmatizer, own_tokenizer)
        self.features = features
        self.fitted = fitted
        self.training_rows = training_rows
        self.thresholds = dict.fromkeys(self.labels, MAJORITY_THRESHOLD)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        documents = self.keyed_tokens(dataset)
        if not self.grows_forests():
            return self.score(documents, self.features.entries(documents)).drop(
                DOC, "tokens"
            )
        scores = self.score_gathered(self.features.gathered(documents))
        return (
            documents.drop("tokens", *_SCORE_COLUMNS)
            .join(scores.select(DOC, *_SCORE_COLUMNS).hint("merge"), DOC)
            .drop(DOC)
        )

    def classify(self, df: DataFrame, text_col: str) -> DataFrame:
        """Run ``transform`` on ``text_col`` instead of the text column used for training."""
        return self.transform(df, {self.textCol: text_col})

    def predict(
        self, df: DataFrame, text_col: str, *passthrough_cols: str
    ) -> DataFrame:
        """Return only ``passthrough_cols`` and ``predicted``. Unlike :meth:`classify`, this does not materialize the text."""
        # The keys are materialized before use, so a task retry cannot change them.
        documents = (
            self.copy({self.textCol: text_col})
            .tokenize(df)
            .withColumn(DOC, monotonically_increasing_id())
        )
        return self.score_gathered(
            self.features.gathered(documents, *passthrough_cols)
        ).select(*passthrough_cols, "predicted")

    def keyed_tokens(self, df: DataFrame) -> DataFrame:
        """Tokenize the input and materialize it with a document key, keeping all columns."""
        return with_row_key(self.tokenize(df), DOC)

    def score(self, documents: DataFrame, entries: DataFrame) -> DataFrame:
        """Score documents using entries precomputed with this model's ``features``."""
        thresholds = [self.thresholds[label] for label in self.labels]
        scale = 10**PROBABILITY_DECIMALS
        return (
            self.fitted.estimate(documents, entries)
            .withColumn(
                "_estimates",
                transform(
                    "_estimates", lambda estimate: rint(estimate * scale) / scale
                ),
            )
            .withColumn(
                "probabilities", map_from_arrays(label_array(self.labels), "_estimates")
            )
            .withColumn(
                "predicted",
                labels_meeting_thresholds("_estimates", self.labels, thresholds),
            )
            .drop("_estimates")
        )

    def score_gathered(self, vectorized_df: DataFrame) -> DataFrame:
        """Score documents that already have ``_entries``. Forests read them once; other models need them materialized."""
        documents = (
            vectorized_df if self.grows_forests() else materialize(vectorized_df)
        )
        return self.score(documents, explode_entries(documents)).drop("_entries")

    def with_thresholds(self, thresholds: Mapping[str, float]) -> "TopicModel":
        model = self.copy()
        model.thresholds = dict.fromkeys(self.labels, MAJORITY_THRESHOLD) | dict(
            thresholds
        )
        return model

    def pruned(self, min_split: int) -> "TopicModel":
        """Return a copy pruned to a larger ``minSplit``. This only removes forest splits, so no refit is needed."""
        model = self.copy({self.minSplit: min_split})
        if isinstance(self.fitted, Forests):
            model.fitted = self.fitted.pruned(min_split)
        return model

    def write(self) -> MLWriter:
        return _TopicModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TopicModelReader()


class _TopicModelWriter(MLWriter):
    def __init__(self, model: TopicModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self.model
        writes = [
            lambda: model.fitted.save(spark, f"{path}/fitted"),
            lambda: model.lemmatizer.dictionary.write.parquet(f"{path}/lemmas"),
            lambda: model.features.vocabulary.write.parquet(f"{path}/vocabulary"),
        ]
        metadata = {
            "fitted": run_concurrently(spark, writes)[0],
            "labels": model.labels,
            "thresholds": model.thresholds,
            "trainingRows": model.training_rows,
            "ownTokenizer": model.own_tokenizer
            and cloudpickle.dumps(_make_picklable(model.own_tokenizer)).hex(),
        }
        DefaultParamsWriter.saveMetadata(model, path, spark, extraMetadata=metadata)


class _TopicModelReader(MLReader):
    def load(self, path: str) -> TopicModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        params = metadata["defaultParamMap"] | metadata["paramMap"]
        vocabulary = spark.read.schema("term string, idf double").parquet(
            f"{path}/vocabulary"
        )
        fitted_cls = (
            Forests if params["learner"] == Learner.RANDOM_FOREST else LinearModels
        )
        model = TopicModel(
            metadata["labels"],
            Lemmatizer(spark.read.schema(NOUN_LEMMAS).parquet(f"{path}/lemmas")),
            metadata["ownTokenizer"]
            and pickle.loads(bytes.fromhex(metadata["ownTokenizer"])),
            Features(params["branches"], params["ngramMax"], vocabulary),
            fitted_cls.load(spark, f"{path}/fitted", **metadata["fitted"]),
            metadata["trainingRows"],
        )._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model.with_thresholds(metadata["thresholds"])


def _make_picklable(tokenizer: OwnTokenizer) -> OwnTokenizer:
    """Return a picklable tokenizer. A UDF holds a JVM reference once used, so it is rebuilt from its components."""
    if not hasattr(tokenizer, "evalType"):
        return tokenizer
    func = tokenizer.func
    return_type = tokenizer.returnType
    eval_type = tokenizer.evalType
    return lambda text: UserDefinedFunction(func, return_type, evalType=eval_type)(text)


def publish_model(
    model: TopicModel, path: str, reports: Mapping[str, DataFrame] | None = None
) -> None:
    """Atomically publish ``model`` and any reports as the current version at ``path``."""
    spark = model.features.vocabulary.sparkSession
    with StoredFolder(spark, path).replacing() as folder:
        model.write().session(spark).save(f"{folder}/model")
        for name, report in (reports or {}).items():
            report.write.parquet(f"{folder}/reports/{name}")


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """Load the latest model published at ``path``. The training tables are not required.

    Custom tokenizers are stored as pickles, so only load models you trust.
    """
    return (
        TopicModel.read()
        .session(spark)
        .load(f"{StoredFolder(spark, path).location()}/model")
    )


def load_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Load a report published with the current model."""
    return spark.read.parquet(f"{StoredFolder(spark, path).location()}/reports/{name}")
