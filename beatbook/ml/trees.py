"""Utilities for inspecting fitted tree models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from beatbook.ml.encoding import INPUTS
from beatbook.workspace import create_local_df


def get_feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return each feature's impurity-based importance, summed over its slots, sorted descending and then by name."""
    encoder, tree_model = model.stages
    totals = dict.fromkeys(INPUTS, 0.0)
    for (name, _), importance in zip(
        encoder.slots(), tree_model.featureImportances.toArray(), strict=True
    ):
        totals[name] += float(importance)
    return sorted(totals.items(), key=lambda item: (-item[1], item[0]))


def read_boosted_nodes(
    spark: SparkSession, model: PipelineModel, model_path: str
) -> DataFrame:
    """Read the nodes of a gradient-boosted tree model from the Parquet data saved by MLlib.

    Internal nodes have a ``slot``, a ``threshold`` and two children. ``leaf_value`` is in log odds, which is twice
    MLlib's margin. ``cover`` is the total weight of the training rows that reached the node.
    """
    weights = ", ".join(f"{2 * weight!r}D" for weight in model.stages[-1].treeWeights)
    is_internal = "nodeData.leftChild >= 0"
    return spark.read.parquet(f"{model_path}/stages/*GBT*/data").selectExpr(
        "treeID AS tree_no",
        "nodeData.id AS node_no",
        f"IF({is_internal}, nodeData.split.featureIndex, NULL) AS slot",
        f"IF({is_internal}, nodeData.split.leftCategoriesOrThreshold[0], NULL) AS threshold",
        f"IF({is_internal}, nodeData.leftChild, NULL) AS at_most",
        f"IF({is_internal}, nodeData.rightChild, NULL) AS above",
        f"IF({is_internal}, NULL, nodeData.prediction * array({weights})[treeID]) AS leaf_value",
        "nodeData.impurityStats[0] AS cover",
    )


def to_decision_rules(nodes: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each node with its parent, its incoming branch and the name of its split feature."""
    slots = [(slot, name) for slot, (_, name) in enumerate(model.stages[0].slots())]
    feature_names = create_local_df(
        nodes.sparkSession, slots, "slot INT, feature_name STRING"
    )
    parents = nodes.selectExpr(
        "tree_no",
        "node_no AS parent_no",
        "stack(2, 'at_most', at_most, 'above', above) AS (branch, node_no)",
    )
    return (
        nodes.join(parents, ["tree_no", "node_no"], "left")
        .join(feature_names, "slot", "left")
        .select(
            "tree_no",
            "node_no",
            "parent_no",
            "branch",
            "feature_name",
            "threshold",
            "leaf_value",
        )
    )
