"""Jobs that train, save and apply the ML models.

Each job publishes its results as tables, with the saved Spark ML model at the location
``model``. Supervised jobs also publish ``quality``: one metric (``measure``) evaluated on the held-out rows,
for both the ``model`` and a simple ``baseline``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from molclaim.functions.chemistry.features import FINGERPRINT_BITS
from molclaim.model import Warehouse
from molclaim.operators.analogues import fingerprint_twins
from molclaim.operators.examples import build_claim_examples, build_patent_examples
from molclaim.operators.ordering import with_running_sums
from molclaim.operators.pages import with_patent_status
from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.sized import SizedTable
from molclaim.sources.snapshots import SnapshotDraft, Snapshot, open_snapshot

# K-means converges once no centroid moves further than this. Fingerprints that differ in one bit are at distance 1.
_CONVERGENCE_TOLERANCE = 0.1
_SEED = 1
_PATENT_COLUMNS = ("patent_id", "patent_num", "pub_date")
_IS_TRAINING = "NOT held_out AND label IS NOT NULL"
_TRAINING_ROWS_PER_TASK = 200_000


def _repartition_deterministically(
    df: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition and sort based only on the data, so that seeded sampling is reproducible on any cluster."""
    return df.repartition(
        max(8, math.ceil(row_count / _TRAINING_ROWS_PER_TASK)), *keys
    ).sortWithinPartitions(*keys)


def _train_and_predict(
    draft: SnapshotDraft, examples: DataFrame, keys: Sequence[str], depth: int
) -> DataFrame:
    """Train and save a random forest, then write ``predictions`` for all examples using the saved model.

    A regression forest on 0/1 labels estimates a probability. All labels are integers, so sums are
    exact regardless of aggregation order. ``prediction`` is null if there are no training rows.
    """
    examples, (training_count,) = materialize_with_metrics(
        examples, f"count_if({_IS_TRAINING})"
    )
    examples = examples.withColumn("features", array_to_vector("features"))
    predictions = examples.withColumn("prediction", lit(None).cast("double"))
    if training_count:
        forest = RandomForestRegressor(
            numTrees=12,
            maxDepth=depth,
            minInstancesPerNode=10,
            featureSubsetStrategy="0.7",
            seed=_SEED,
        )
        path = draft.add_location("model")
        forest.fit(
            _repartition_deterministically(
                examples.where(_IS_TRAINING), training_count, keys
            )
        ).save(path)
        predictions = RandomForestRegressionModel.load(path).transform(examples)
    draft.add("predictions", predictions.drop("features"))
    return draft.table("predictions")


def _write_error_metrics(
    draft: SnapshotDraft, metric: str, error_template: str, baseline_expr: str
) -> None:
    """Write the mean held-out error of the model and of a constant baseline aggregated from the training labels."""
    predictions = draft.table("predictions")
    baseline = predictions.where(_IS_TRAINING).selectExpr(baseline_expr).scalar()
    test_df = predictions.where("held_out").withColumns(
        {"model": col("prediction"), "baseline": baseline}
    )
    error_exprs = (
        f"avg({error_template.format(f'{name} - label')}) AS {name}"
        for name in ("model", "baseline")
    )
    draft.add(
        "quality",
        test_df.selectExpr(
            f"'{metric}' AS measure", "count(label) AS examples", *error_exprs
        ),
    )


def train_in_force_model(
    warehouse: Warehouse, fetches: DataFrame, out_dir: str
) -> Snapshot:
    """Train on warehouse features to predict the probability that a patent is in force; pages supply only labels."""
    draft = open_snapshot(fetches.sparkSession, out_dir).draft(empty=True)
    patents = with_patent_status(warehouse.patents, fetches).select(
        *_PATENT_COLUMNS, "in_force"
    )
    _train_and_predict(
        draft,
        build_patent_examples(patents, warehouse.mentions, "in_force"),
        ["patent_id"],
        depth=5,
    )
    _write_error_metrics(draft, "mean squared error", "pow({}, 2)", "avg(label)")
    return draft.publish()


def train_expiry_model(
    warehouse: Warehouse, fetches: DataFrame, out_dir: str
) -> Snapshot:
    """Train on warehouse features to predict the days from publication to expiry; pages supply only labels."""
    draft = open_snapshot(fetches.sparkSession, out_dir).draft(empty=True)
    patents = with_patent_status(warehouse.patents, fetches).select(
        *_PATENT_COLUMNS, "expiry_date"
    )
    examples = build_patent_examples(
        patents, warehouse.mentions, "datediff(expiry_date, date(pub_date))"
    )
    _train_and_predict(draft, examples, ["patent_id"], depth=3)
    _write_error_metrics(
        draft, "mean absolute error in days", "abs({})", "median(label)"
    )
    return draft.publish()


def train_claims_model(
    warehouse: Warehouse, held_out_from: date, out_dir: str
) -> Snapshot:
    """Train a model to predict which disclosed compounds are also claimed.

    Patents before ``held_out_from`` form the training set, and the rest form the test set.
    """
    draft = open_snapshot(warehouse.mentions.sparkSession, out_dir).draft(empty=True)
    examples = build_claim_examples(warehouse, held_out_from)
    test_df = _train_and_predict(
        draft, examples, ["compound_id", "patent_id"], depth=7
    ).where("held_out")
    scores_df = test_df.selectExpr(
        "label", "prediction AS model", "total_freq AS baseline"
    )
    draft.add("quality", area_under_roc(scores_df, ["model", "baseline"]))
    return draft.publish()


def area_under_roc(scores_df: DataFrame, score_cols: list[str]) -> DataFrame:
    """Return a single row with the ROC AUC of each score column. Tied pairs count as 0.5."""
    counts = scores_df.unpivot("label", score_cols, "name", "score").groupBy(
        "name", "score"
    )
    counts = counts.agg(
        expr("sum(label) AS positives"), expr("sum(1 - label) AS negatives")
    )
    cumulative = with_running_sums(
        counts, {"negatives_so_far": col("negatives")}, ["name"], ["score"]
    )
    auc_df = (
        cumulative.withColumn("beaten", expr("negatives_so_far - negatives / 2"))
        .groupBy("name")
        .agg(
            expr("bigint(sum(positives + negatives)) AS examples"),
            expr(
                "try_divide(sum(positives * beaten), sum(positives) * sum(negatives)) AS area"
            ),
        )
    )
    pivot_exprs = (
        f"max(if(name = '{name}', area, NULL)) AS {name}" for name in score_cols
    )
    return auc_df.selectExpr(
        "'area under the ROC curve' AS measure",
        "nvl(max(examples), 0) AS examples",
        *pivot_exprs,
    )


def cluster_chemical_space(
    compounds: DataFrame, out_dir: str, regions: int = 20
) -> Snapshot:
    """Cluster compounds into regions using k-means on their distinct fingerprints, weighted by compound count.

    Publishes ``regions``, with each region's centroid (mean fingerprint) for assigning new compounds, and
    ``members``, with each compound's region and squared distance to that centroid.
    """
    draft = open_snapshot(compounds.sparkSession, out_dir).draft(empty=True)
    fingerprints = fingerprint_twins(compounds)
    assignments = materialize(
        _assign_kmeans_regions(fingerprints.groups, regions).select(
            "twin_id", "twins", "bit_count", "bits", "region"
        )
    )

    sizes = assignments.groupBy("region").agg(
        expr("min(twin_id) AS region_id"), expr("sum(twins) AS compounds")
    )
    bit_frequencies = (
        assignments.selectExpr("region", "twins", "explode(bits) AS bit")
        .groupBy("region", "bit")
        .agg(expr("sum(twins) AS setters"))
        .groupBy("region")
        .agg(expr("map_from_entries(collect_list((int(bit), setters))) AS setters"))
    )
    mean_expr = f"transform(sequence(0, {FINGERPRINT_BITS - 1}), bit -> nvl(setters[bit], 0) / compounds)"
    centroids = sizes.join(bit_frequencies, "region").selectExpr(
        *sizes.columns, f"{mean_expr} AS mean_fingerprint"
    )
    squared_norm = "aggregate(mean_fingerprint, 0D, (total, x) -> total + x * x)"
    draft.add("regions", centroids.withColumn("squared_length", expr(squared_norm)))

    dot_product = (
        "aggregate(bits, 0D, (total, bit) -> total + mean_fingerprint[int(bit)])"
    )
    # Safe to broadcast: the table has only one row per region.
    distances = assignments.join(
        broadcast(draft.table("regions")), "region"
    ).selectExpr(
        "twin_id",
        "bit_count",
        "region_id",
        f"greatest(bit_count - 2 * {dot_product} + squared_length, 0) AS distance",
    )
    draft.add(
        "members", fingerprints.members.join(distances, "twin_id").drop("twin_id")
    )
    return draft.publish()


def _assign_kmeans_regions(groups: SizedTable, num_regions: int) -> DataFrame:
    """Assign a ``region`` to each distinct fingerprint. Uses sparse vectors, as only a few of the 1024 bits are set."""
    if groups.count < 2:
        return groups.rows.withColumn("region", lit(0))
    bit_names = [str(bit) for bit in range(FINGERPRINT_BITS)]
    vectorizer = CountVectorizerModel.from_vocabulary(
        bit_names, inputCol="bit_names", outputCol="features"
    )
    partitioned_df = _repartition_deterministically(
        groups.rows, groups.count, ["twin_id"]
    )
    features_df = vectorizer.transform(
        partitioned_df.withColumn("bit_names", col("bits").cast("array<string>"))
    )
    # Random initialization gives tighter clusters here than Spark's default (k-means||), which favours distant points.
    k_means = KMeans(
        k=num_regions,
        initMode="random",
        weightCol="twins",
        predictionCol="region",
        seed=_SEED,
    )
    return (
        k_means.setTol(_CONVERGENCE_TOLERANCE)
        .setMaxIter(2**31 - 1)
        .fit(features_df)
        .transform(features_df)
    )
