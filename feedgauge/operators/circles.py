"""Connected components ("circles") of the messenger's sender-recipient graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from feedgauge.operators.graph import connected_components, to_undirected_edges
from feedgauge.scratch import new_scratch_path, materialize_to_parquet


def messenger_connected_components(messages: DataFrame) -> DataFrame:
    """Return `(user_id, circle_id, circle_size, contacts)` for every user who exchanged a message with another user.

    `circle_id` is the smallest user id in the component. Both sides of every join are materialized, so that adaptive
    query execution can split skewed keys, such as a hub account or a giant component, across many tasks.
    """
    scratch_dir = new_scratch_path(messages.sparkSession, "circles")
    edges = materialize_to_parquet(
        to_undirected_edges(messages, "user_id", "receiver_id"), f"{scratch_dir}/links"
    )
    members = materialize_to_parquet(
        connected_components(edges, scratch_dir), f"{scratch_dir}/members"
    )
    component_sizes = members.groupBy("group").agg(
        F.min("node").alias("circle_id"), count("*").alias("circle_size")
    )
    return members.join(
        materialize_to_parquet(component_sizes, f"{scratch_dir}/sizes"), "group"
    ).select(
        col("node").alias("user_id"),
        "circle_id",
        "circle_size",
        col("degree").alias("contacts"),
    )
