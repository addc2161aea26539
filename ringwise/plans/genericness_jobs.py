"""Genericness jobs: rule scores, pruning the source graph, and the learned score."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringwise.operators import genericness as Gn
from ringwise.session import work_dir
from ringwise.sources.tables import read_table


def _graph(spark, base_dir):
    return read_table(spark, base_dir, "graph_nodes"), read_table(spark, base_dir, "graph_edges")


def email_genericness(spark: SparkSession, base_dir: str) -> DataFrame:
    return Gn.email_genericness(*_graph(spark, base_dir))


def phone_genericness(spark, base_dir) -> DataFrame:
    return Gn.phone_genericness(*_graph(spark, base_dir))


def generic_prune(spark, base_dir, threshold: float = 0.9, out_dir: str | None = None) -> DataFrame:
    """Write kept nodes, pruned edges and per-label drop counts; return the kept nodes."""
    nodes, edges = _graph(spark, base_dir)
    kept, kept_edges, dropped = Gn.generic_prune(nodes, edges, threshold)
    out_dir = out_dir or work_dir(spark, "generic-prune")
    kept.write.parquet(os.path.join(out_dir, "nodes"))
    kept_edges.write.parquet(os.path.join(out_dir, "edges"))
    report = Gn.prune_report(edges, spark.read.parquet(os.path.join(out_dir, "edges")), dropped)
    report.coalesce(1).write.json(os.path.join(out_dir, "_report"))
    return spark.read.parquet(os.path.join(out_dir, "nodes"))


def genericness_model(spark, base_dir, seed: int = 42, holdout: float = 0.2,
                      model_dir: str | None = None) -> DataFrame:
    """Train logistic regression on analyst verdicts; report held-out AUC; score every email and phone.

    The hold-out is a fixed fraction of labelled nodes chosen by a seeded hash
    of the node id, so reruns split the same way.  Returns ``(node_id, score)``;
    the fitted model and a one-row report (AUC and set sizes) are saved under
    ``model_dir``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    nodes, edges = _graph(spark, base_dir)
    reviews = read_table(spark, base_dir, "generic_reviews")
    feats = Gn.model_features(nodes, edges)
    names = [c for c in feats.columns if c != "node_id"]
    labelled = (feats.join(Gn.latest_verdicts(reviews), "node_id")
                     .withColumn("label", F.col("is_generic").cast("double"))
                     .withColumn("_u", (F.xxhash64(F.lit(seed), F.col("node_id")).bitwiseAND(F.lit(0xFFFFFF).cast("bigint"))) / float(1 << 24)))
    train = labelled.where(F.col("_u") >= holdout)
    test = labelled.where(F.col("_u") < holdout)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="raw"),
                            StandardScaler(inputCol="raw", outputCol="features"),
                            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.1,
                                               maxIter=100)])
    model = pipe.fit(train)
    model_dir = model_dir or work_dir(spark, "genericness-model")
    model.write().save(os.path.join(model_dir, "model"))
    scored_test = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored_test)
    counts = test.groupBy().agg(F.count_if(F.col("label") == 1).alias("pos"),
                                F.count_if(F.col("label") == 0).alias("neg")).first()
    spark.createDataFrame([(float(auc), int(counts["pos"] or 0), int(counts["neg"] or 0))],
                          "holdout_auc double, holdout_generic bigint, holdout_specific bigint") \
         .coalesce(1).write.mode("errorifexists").json(os.path.join(model_dir, "report"))
    scores = model.transform(feats).select("node_id", vector_to_array("probability")[1].alias("score"))
    return scores


# Reference SQL (DuckDB dialect) stating what the rule scores return.
_DEGREE_SQL = """
WITH adj AS (
  SELECT e.src AS a, e.dst AS b FROM graph_edges e
  JOIN graph_nodes s ON s.node_id = e.src JOIN graph_nodes d ON d.node_id = e.dst WHERE e.src <> e.dst
), pairs AS (SELECT DISTINCT a AS node_id, b AS nbr FROM adj UNION SELECT DISTINCT b, a FROM adj)
SELECT n.node_id, count(p.nbr) AS degree FROM graph_nodes n LEFT JOIN pairs p USING (node_id) GROUP BY n.node_id
"""

EMAIL_GENERICNESS_SQL = f"""
WITH deg AS ({_DEGREE_SQL})
SELECT node_id, value, degree,
       round(greatest(CASE WHEN split_part(lower(trim(value)), '@', 1) IN ('noreply', 'info', 'test')
                           THEN 1.0 ELSE 0.0 END, 1 - 1 / greatest(degree, 1)), 6) AS score
FROM graph_nodes JOIN deg USING (node_id)
WHERE list_contains(labels, 'email') AND value IS NOT NULL
"""

PHONE_GENERICNESS_SQL = f"""
WITH deg AS ({_DEGREE_SQL}),
p AS (SELECT node_id, value, degree, regexp_replace(value, '[^0-9]', '', 'g') AS d
      FROM graph_nodes JOIN deg USING (node_id) WHERE list_contains(labels, 'mobile') AND value IS NOT NULL)
SELECT node_id, value, degree,
       round(greatest(CASE WHEN length(d) >= 2 AND (
                                 length(replace(d, left(d, 1), '')) = 0
                              OR contains(repeat('0123456789', length(d) // 10 + 2), d)
                              OR contains(repeat('9876543210', length(d) // 10 + 2), d))
                           THEN 1.0 ELSE 0.0 END, 1 - 1 / greatest(degree, 1)), 6) AS score
FROM p
"""
